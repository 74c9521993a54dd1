"""Helpers for media URLs and the ``ext:url`` keys used to count them in events."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.columns import ColumnOrName, let


def extract_extension(url: ColumnOrName) -> Column:
    """Return the text after a URL's last dot, or the whole URL if it has no dot."""
    return F.substring_index(url, ".", -1)


def build_url_key(url: ColumnOrName) -> Column:
    """Build the ``ext:url`` key for a URL."""
    return F.concat(extract_extension(url), F.lit(":"), url)


def url_of(key: ColumnOrName) -> Column:
    """Return the text after a key's first colon, or the whole key if it has no colon."""
    return F.substr(key, F.instr(key, ":") + 1)


def extract_host(url: ColumnOrName) -> Column:
    """Return a URL's ASCII-lowercased host without the port, or null if the URL has no ``://``."""
    host = F.translate(
        F.regexp_extract(url, "://([^/:?#]*)", 1), ascii_uppercase, ascii_lowercase
    )
    return F.when(F.contains(url, F.lit("://")), host)


def listed(urls: ColumnOrName) -> Column:
    """Remove nulls from a URL array, treating a null array as empty."""
    return F.coalesce(F.array_compact(urls), F.array())


def count_by_url(urls: ColumnOrName) -> Column:
    """Return an array's distinct URLs as structs of ``url`` and its occurrence count ``n``.

    Run-length encoding the sorted array costs one sort rather than a scan per URL.
    """

    def count_sorted(sorted_urls: Column) -> Column:
        def build_entries(run_starts: Column) -> Column:
            def build_entry(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(run_starts, i + 1), F.size(sorted_urls))
                return F.struct(
                    F.get(sorted_urls, start).alias("url"),
                    (end - start).cast("bigint").alias("n"),
                )

            return F.transform(run_starts, build_entry)

        boundaries = F.transform(
            sorted_urls,
            lambda url, i: F.when(~url.eqNullSafe(F.get(sorted_urls, i - 1)), i),
        )
        return let(F.array_compact(boundaries), build_entries)

    return let(F.sort_array(listed(urls)), count_sorted)


def count_by_key(urls: ColumnOrName) -> Column:
    """Return the counts from ``count_by_url`` as a map keyed by ``ext:url``."""
    return F.map_from_entries(
        F.transform(
            count_by_url(urls),
            lambda entry: F.struct(build_url_key(entry["url"]), entry["n"]),
        )
    )
