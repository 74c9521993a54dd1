"""JSON parsing that accepts exactly one well-formed object and nothing else."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.columns import ColumnOrName, let

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_object(text: ColumnOrName, fields: str = "") -> Column:
    """Parse ``text`` into a struct of the DDL ``fields``; return null unless it is one object matching that schema.

    ``from_json`` stops reading at the object's closing brace and so would accept ``{} junk``.
    The text is therefore wrapped in an array that ends with a sentinel derived from its hash:
    only a single complete value leaves the sentinel as the second of two elements.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    struct_fields = ", ".join(filter(None, [fields, "_seal string"]))
    parsed = F.from_json(
        wrapped, f"pair array<struct<{struct_fields}>>, broken string", _OPTIONS
    )

    def unwrap(envelope: Column) -> Column:
        pair = envelope["pair"]
        sentinel_matches = (F.size(pair) == 2) & (F.get(pair, 1)["_seal"] == sentinel)
        return F.when(envelope["broken"].isNull() & sentinel_matches, F.get(pair, 0))

    return let(parsed, unwrap)


def preserve_number_literal(text: ColumnOrName, field: str, parsed: Column) -> Column:
    """Return the ``parsed`` value of a string ``field``, restoring a float's original literal from ``text``.

    ``from_json`` converts such numbers via a double, which turns 12345678.5 into 1.23456785E7
    and loses precision. Only values formatted like a double are looked up in the raw text.
    """
    literals = F.regexp_extract_all(
        text, F.lit(rf'"{field}"\s*:\s*(-?[0-9]+[.eE][0-9.eE+-]*)')
    )
    rounded = F.btrim(parsed, F.lit('"')).try_cast("double")
    original = F.try_element_at(
        F.filter(literals, lambda literal: literal.try_cast("double") == rounded),
        F.lit(-1),
    )
    return F.coalesce(
        F.when(
            parsed.rlike(r'\A(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")\z'), original
        ),
        parsed,
    )


def deduplicate_map_keys(mapping: Column) -> Column:
    """Deduplicate a map parsed from JSON, keeping the last entry for each key."""
    keys = F.map_keys(mapping)
    size = F.size(mapping)
    last_entries = F.filter(
        F.map_entries(mapping),
        lambda entry, i: ~F.array_contains(F.slice(keys, i + 2, size), entry["key"]),
    )
    return F.when(
        F.size(F.array_distinct(keys)) < size, F.map_from_entries(last_entries)
    ).otherwise(mapping)


def is_text(value: Column) -> Column:
    """Check whether a variant value is a JSON string, null or missing."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
