"""Upload event serialization: encoding tries as JSON messages, and parsing and validating them."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import urls
from shelfwatch.functions.columns import let, evaluate_once
from shelfwatch.functions.strict_json import (
    is_text,
    deduplicate_map_keys,
    preserve_number_literal,
    parse_object,
)
from shelfwatch.sources.schemas import EVENT_FIELDS, to_ddl

POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
PAYLOAD_SCHEMA = "info string, company_id bigint, production_country string, media_files array<string>"

_INTEGER_FIELDS = [
    name for name, data_type in EVENT_FIELDS.items() if data_type == "bigint"
]
_MAP_FIELDS = [
    name for name, data_type in EVENT_FIELDS.items() if data_type.startswith("map")
]
# Producers encode the flag as a boolean or a number, quoted or unquoted, so it is read as a string.
_WIRE_FIELDS = {**EVENT_FIELDS, "is_created": "string"}
# Variants accept both quoted and unquoted numbers while keeping them distinguishable from other values.
_LENIENT_FIELDS = (
    _WIRE_FIELDS
    | dict.fromkeys(_INTEGER_FIELDS, "variant")
    | dict.fromkeys(_MAP_FIELDS, "map<string,variant>")
)
_TRUTHY_PATTERN = r"\A(true|[+-]?0*[1-9][0-9]*)\z"
_BLANK_PATTERN = r"\A[ \t\r\n]*\z"


def parse_messages(messages: DataFrame, quoted_integers: bool = False) -> DataFrame:
    """Parse each message into event fields, filling in defaults and adding a ``valid`` flag.

    A valid message is a single JSON object whose ids, timestamps and map counts are unquoted,
    non-negative integers that fit in a bigint. Missing, null and unknown fields are allowed. Only
    invalid messages keep their raw ``value``. With ``quoted_integers``, digit strings also count as integers.
    """
    checks = [
        "fields IS NOT NULL",
        *(f"coalesce(fields.{name}, 0) >= 0" for name in _INTEGER_FIELDS),
        *(
            f"coalesce(forall(map_values(fields.{name}), n -> coalesce(n, -1) >= 0), true)"
            for name in _MAP_FIELDS
        ),
    ]
    if quoted_integers:
        fields = let(parse_object("value", to_ddl(_LENIENT_FIELDS)), _unquote_integers)
    else:
        fields = parse_object("value", to_ddl(_WIRE_FIELDS))
    return (
        messages.select("*", evaluate_once(fields).alias("fields"))
        .withColumn("valid", F.expr(" AND ".join(checks)))
        .select(
            *POSITION_COLUMNS,
            "broker_ts",
            "valid",
            F.expr("if(valid, NULL, value) AS value"),
            *(_with_default(name).alias(name) for name in EVENT_FIELDS),
        )
    )


def select_valid_events(parsed: DataFrame) -> DataFrame:
    """Return valid messages as typed events, with their topic, partition, offset and ``broker_ts``."""
    return parsed.where("valid").drop("valid", "value")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return distinct invalid messages, unchanged, with a rejection reason: empty, not_object or bad_field."""
    reason = (
        F.when(F.col("value").isNull() | F.col("value").rlike(_BLANK_PATTERN), "empty")
        .when(parse_object("value").isNull(), "not_object")
        .otherwise("bad_field")
    )
    return (
        parsed.where("NOT valid")
        .select(*POSITION_COLUMNS, "broker_ts", "value")
        .distinct()
        .withColumn("reason", reason)
    )


def encode(requests: DataFrame) -> DataFrame:
    """Serialize each queued try as a single-line JSON event, returning ``request_seq`` and ``value``."""
    json_options = {"ignoreNullFields": "false"}
    payload = F.struct(
        "info",
        "company_id",
        F.col("country").alias("production_country"),
        urls.listed("media_files").alias("media_files"),
    )
    events = requests.withColumns(
        {
            "up_ts": F.coalesce("up_ts", F.lit(0)),
            "url_by_media": urls.count_by_key("media_files"),
            "data": F.to_json(payload, json_options),
        }
    )
    return events.select(
        "request_seq",
        _escape_line_separators(F.to_json(F.struct(*EVENT_FIELDS), json_options)).alias(
            "value"
        ),
    )


def decode_round_trip(messages: DataFrame) -> DataFrame:
    """Return encoded messages alongside the fields that a consumer would decode from them."""
    return (
        messages.withColumn("fields", F.from_json("value", to_ddl(EVENT_FIELDS)))
        .withColumn("payload", F.from_json("fields.data", PAYLOAD_SCHEMA))
        .select(
            *messages.columns,
            *(
                f"fields.{name}"
                for name in (
                    "ts_ns",
                    "item_id",
                    "country",
                    "up_ts",
                    "is_created",
                    "url_by_media",
                )
            ),
            "payload.info",
            "payload.media_files",
        )
    )


def count_urls(requests: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct URL per queued try, without a shuffle."""
    url_counts = requests.select(
        "request_seq", F.inline(urls.count_by_url("media_files"))
    )
    return url_counts.select(
        "request_seq",
        urls.build_url_key("url").alias("url_key"),
        urls.extract_extension("url").alias("ext"),
        "n",
    )


def unpack_event_payloads(events: DataFrame) -> DataFrame:
    """Parse each event's nested payload and check whether it matches the event's top-level columns."""
    # Variants preserve the JSON type; string fields would silently accept numbers as text.
    variant_schema = "info variant, company_id bigint, production_country variant, media_files array<variant>"
    payload = F.col("payload")
    type_checks = [
        payload.isNotNull(),
        is_text(payload["info"]),
        is_text(payload["production_country"]),
        F.coalesce(F.forall(payload["media_files"], is_text), F.lit(True)),
    ]
    country = payload["production_country"].cast("string")
    media_files = payload["media_files"].cast("array<string>")
    event_urls = F.transform(F.map_keys("url_by_media"), urls.url_of)
    output_columns = {
        "info": payload["info"].cast("string"),
        "payload_company_id": payload["company_id"],
        "production_country": country,
        "media_files": media_files,
        "company_agrees": payload["company_id"].eqNullSafe(F.col("company_id")),
        "country_agrees": country.eqNullSafe(F.col("country")),
        "urls_agree": _sorted_distinct(urls.listed(media_files))
        == _sorted_distinct(event_urls),
    }
    return (
        events.select(
            "*", evaluate_once(parse_object("data", variant_schema)).alias("payload")
        )
        .withColumn("parsed", reduce(operator.and_, type_checks))
        .select(
            "arrival_seq",
            "parsed",
            *(
                F.when(F.col("parsed"), value).alias(name)
                for name, value in output_columns.items()
            ),
        )
    )


def _with_default(name: str) -> Column:
    value = F.col(f"fields.{name}")
    if name in _INTEGER_FIELDS:
        return F.coalesce(value, F.lit(0))
    if name in _MAP_FIELDS:
        return F.coalesce(deduplicate_map_keys(value), F.create_map())
    if name == "is_created":
        return F.coalesce(value.rlike(_TRUTHY_PATTERN), F.lit(False))
    text = preserve_number_literal("value", name, value)
    return text if name == "country" else F.coalesce(text, F.lit(""))


def _unquote_integers(fields: Column) -> Column:
    """Cast integer and digit-string variants to bigint. Other non-null values become -1 and fail validation."""

    def parse_integer(value: Column) -> Column:
        variant_type = F.schema_of_variant(value)
        text = value.cast("string")
        is_unsigned_integer = variant_type.isin("BIGINT", "STRING") & text.rlike(
            r"\A[0-9]+\z"
        )
        return F.when(
            variant_type != "VOID",
            F.coalesce(F.when(is_unsigned_integer, text.try_cast("bigint")), F.lit(-1)),
        )

    def convert_field(name: str) -> Column:
        if name in _MAP_FIELDS:
            return F.transform_values(
                deduplicate_map_keys(fields[name]),
                lambda _, count: parse_integer(count),
            )
        return parse_integer(fields[name]) if name in _INTEGER_FIELDS else fields[name]

    return F.when(
        fields.isNotNull(),
        F.struct(*(convert_field(name).alias(name) for name in EVENT_FIELDS)),
    )


def _escape_line_separators(text: Column) -> Column:
    """Escape Unicode line separators, which JSON allows unescaped but some readers treat as line breaks."""
    for code_point in (0x85, 0x2028, 0x2029):
        text = F.replace(text, F.lit(chr(code_point)), F.lit(f"\\u{code_point:04x}"))
    return text


def _sorted_distinct(values: Column) -> Column:
    return F.sort_array(F.array_distinct(values))
