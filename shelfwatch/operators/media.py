"""Media URL analysis: failure rates by host, and groups of listings that share images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import percent
from shelfwatch.functions.urls import extract_host, url_of
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.keyed import skew_safe_lookup
from shelfwatch.runtime import stage

# Duplicate URLs compress so well that Spark can fail to detect their skew, so they are salted explicitly.
_NUM_SALTS = 64


def compute_host_failures(events: DataFrame) -> DataFrame:
    """Compute the failure rate and the URL, link, try and seller counts for each media host.

    Hosts are deduplicated within each event's row, which avoids a distinct count over events.
    """

    def parse_url_entry(entry: Column) -> Column:
        url = url_of(entry["key"])
        return F.struct(
            extract_host(url).alias("host"),
            url.alias("url"),
            entry["value"].alias("links"),
        )

    host_entries = "transform(array_distinct(entries.host), host -> (host, string(NULL) AS url, 0L AS links))"
    return (
        events.select(
            "company_id",
            "is_created",
            F.transform(F.map_entries("url_by_media"), parse_url_entry).alias(
                "entries"
            ),
        )
        .selectExpr(
            "company_id", "is_created", f"inline(concat(entries, {host_entries}))"
        )
        .groupBy(
            "host", "url", F.expr("if(url IS NULL, company_id, NULL) AS company_id")
        )
        .agg(
            F.expr("sum(links) AS links"),
            F.expr("count_if(url IS NULL) AS tries"),
            F.expr("count_if(url IS NULL AND NOT is_created) AS failed"),
        )
        .groupBy("host")
        .agg(
            F.expr("count(url) AS urls"),
            F.expr("sum(links) AS links"),
            F.expr("sum(tries) AS tries"),
            percent(F.sum("failed"), F.sum("tries")).alias("failure_pct"),
            F.expr("count(company_id) AS sellers"),
        )
    )


def group_items_by_shared_urls(uploads: DataFrame) -> DataFrame:
    """Group items transitively connected by shared URLs, adding each group's item and seller counts.

    Each item is linked to the minimum item id of each of its URLs. This gives the same components as
    linking all pairs, with one edge per item even for a placeholder image shared by millions.
    """
    salt = F.expr(f"int(pmod(xxhash64(item_id, ts), {_NUM_SALTS})) AS salt")
    listings = stage(
        uploads.select(
            "item_id", "company_id", F.map_keys("url_by_media").alias("urls"), salt
        )
    )
    item_urls = listings.select("item_id", "salt", F.explode("urls").alias("url"))
    edges = skew_safe_lookup(
        item_urls, _get_min_item_per_url(item_urls), ["url", "salt"], "inner"
    ).select("item_id", "hub")
    group_members = connected_components(edges).toDF("item_id", "group_id")
    # Staging gives Spark the actual table size, so it broadcasts when groups are few and never shuffles a huge group.
    group_sizes = stage(
        skew_safe_lookup(
            listings.select("item_id", "company_id"),
            group_members,
            ["item_id"],
            "inner",
        )
        .groupBy("group_id")
        .agg(
            F.countDistinct("item_id").alias("group_items"),
            F.countDistinct("company_id").alias("group_sellers"),
        )
    )
    return skew_safe_lookup(group_members, group_sizes, ["group_id"], "inner").select(
        "item_id", "group_id", "group_items", "group_sellers"
    )


def _get_min_item_per_url(item_urls: DataFrame) -> DataFrame:
    """Return the minimum item id of each shared URL, replicated for every salt that the URL occurs with."""
    return (
        item_urls.groupBy("url")
        .agg(
            F.expr("min(item_id) AS hub"),
            F.expr("max(item_id) AS other"),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
        .where("hub < other")
        .selectExpr("*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt")
        .where("getbit(salts, salt) = 1")
    )
