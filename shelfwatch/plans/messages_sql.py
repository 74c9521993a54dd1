"""DuckDB reference SQL for the topic message and consumer queries."""

from collections.abc import Callable

_INTEGER_FIELDS = ("ts_ns", "item_id", "company_id", "category_id", "up_ts")
_MAP_FIELDS = ("media", "url_by_media")


def _is_count(node: str) -> str:
    return f"coalesce(json_type({node}) IN ('UBIGINT', 'BIGINT') AND try_cast({node} AS BIGINT) >= 0, false)"


def _json_type(name: str) -> str:
    return f"coalesce(json_type(j, '$.{name}'), 'NULL')"


def _extract_integer(name: str) -> str:
    return f"coalesce(try_cast(j ->> '{name}' AS BIGINT), 0) AS {name}"


def _extract_text(name: str) -> str:
    return f"coalesce(j ->> '{name}', '') AS {name}"


def _extract_map(name: str) -> str:
    return f"coalesce(try_cast(j -> '{name}' AS MAP(TEXT, BIGINT)), MAP {{}}) AS {name}"


def _parse_json_object(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column}::JSON END END"


def _is_count_or_digits(node: str) -> str:
    is_digit_string = f"regexp_full_match({node} ->> '$', '[0-9]+') AND try_cast({node} ->> '$' AS BIGINT) >= 0"
    return f"({_is_count(node)} OR coalesce(json_type({node}) = 'VARCHAR' AND {is_digit_string}, false))"


def _build_field_checks(is_count: Callable[[str], str]) -> str:
    return " AND ".join(
        [
            f"({_json_type(name)} = 'NULL' OR {is_count(f'json_extract(j, {name!r})')})"
            for name in _INTEGER_FIELDS
        ]
        + [
            f"""({_json_type(name)} = 'NULL' OR {_json_type(name)} = 'OBJECT'
            AND len(list_filter(json_extract(j, '$.{name}.*'), lambda n: NOT {is_count("n")})) = 0)"""
            for name in _MAP_FIELDS
        ]
    )


_IS_CREATED = "coalesce(regexp_full_match(j ->> 'is_created', 'true|[+-]?[0-9]*[1-9][0-9]*'), false) AS is_created"
_LATEST_FIRST_ORDER = "broker_ts DESC, topic DESC, partition_id DESC, msg_offset DESC"

_VALIDATED_CTE = f"""
checked AS (
    SELECT *, j IS NOT NULL AND {_build_field_checks(_is_count)} AS valid
    FROM (SELECT *, {_parse_json_object("value")} AS j FROM (SELECT DISTINCT * FROM topic_messages))
)"""

_DECODED_CTES = f"""{_VALIDATED_CTE},
decoded AS (
    SELECT topic, partition_id, msg_offset, broker_ts,
        {_extract_integer("ts_ns")}, {_extract_integer("item_id")}, {_extract_integer("company_id")}, {_extract_integer("category_id")},
        {_extract_text("origin")}, {_extract_map("media")}, j ->> 'country' AS country, {_extract_map("url_by_media")},
        {_extract_text("event")}, {_extract_text("attempt_id")}, {_extract_text("request_id")}, {_extract_integer("up_ts")},
        {_IS_CREATED},
        {_extract_text("origin_id")}, {_extract_text("data")}
    FROM checked WHERE valid
)"""

MESSAGE_FACTS_CTES = f"""{_DECODED_CTES},
winners AS (
    SELECT ts_ns AS ts, * FROM decoded
    QUALIFY row_number() OVER (PARTITION BY item_id, ts_ns ORDER BY {_LATEST_FIRST_ORDER}) = 1
),
uploads AS (SELECT ts, item_id, company_id, category_id, origin, media, country, url_by_media FROM winners),
statuses AS (SELECT ts, item_id, is_created, up_ts FROM winners)"""

DECODE_MESSAGES = f"WITH {_DECODED_CTES} SELECT * EXCLUDE (broker_ts) FROM decoded"

REJECTED_MESSAGES = rf"""WITH {_VALIDATED_CTE}
SELECT topic, partition_id, msg_offset, broker_ts, value,
    CASE WHEN value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') THEN 'empty'
        WHEN j IS NULL THEN 'not_object' ELSE 'bad_field' END AS reason
FROM checked WHERE NOT valid"""

QUARANTINE_REPLAY = f"""WITH {_VALIDATED_CTE},
readable AS (
    SELECT topic, partition_id, msg_offset, broker_ts,
        {_extract_integer("ts_ns")}, {_extract_integer("item_id")}, {_extract_integer("company_id")}, {_extract_integer("up_ts")}, {_IS_CREATED}
    FROM checked WHERE j IS NOT NULL AND {_build_field_checks(_is_count_or_digits)}
),
judged AS (
    SELECT topic, partition_id, msg_offset, if(row_number() OVER w = 1, 'stored', 'superseded') AS outcome, item_id,
        ts_ns AS ts, first(company_id) OVER w AS company_id, first(is_created) OVER w AS is_created,
        first(up_ts) OVER w AS up_ts
    FROM readable WINDOW w AS (PARTITION BY item_id, ts_ns ORDER BY {_LATEST_FIRST_ORDER})
)
SELECT topic, partition_id, msg_offset, coalesce(outcome, 'rejected') AS outcome, item_id, ts, company_id, is_created,
    up_ts
FROM checked LEFT JOIN judged USING (topic, partition_id, msg_offset) WHERE NOT valid"""

MEDIA_URL_COUNTS = """
SELECT request_seq, ext || ':' || url AS url_key, ext, count(*) AS n
FROM (SELECT *, string_split(url, '.')[-1] AS ext
    FROM (SELECT request_seq, unnest(media_files) AS url FROM upload_requests))
WHERE url IS NOT NULL GROUP BY ALL"""

UNPACK_PAYLOADS = f"""
WITH payloads AS (
    SELECT arrival_seq, company_id, country, url_by_media, j ->> 'info' AS info,
        try_cast(j ->> 'company_id' AS BIGINT) AS payload_company_id, j ->> 'production_country' AS production_country,
        CASE WHEN {_json_type("media_files")} = 'ARRAY' THEN j ->> '$.media_files[*]' END AS media_files
    FROM (SELECT *, {_parse_json_object("data")} AS j FROM upload_events)
    WHERE j IS NOT NULL
        AND {_json_type("info")} IN ('NULL', 'VARCHAR') AND {_json_type("production_country")} IN ('NULL', 'VARCHAR')
        AND ({_json_type("company_id")} = 'NULL'
            OR {_json_type("company_id")} IN ('BIGINT', 'UBIGINT') AND try_cast(j ->> 'company_id' AS BIGINT) IS NOT NULL)
        AND {_json_type("media_files")} IN ('NULL', 'ARRAY')
        AND list_has_all(['VARCHAR', 'NULL'], json_type(j, '$.media_files[*]'))
),
compared AS (
    SELECT * EXCLUDE (company_id, country, url_by_media),
        payload_company_id IS NOT DISTINCT FROM company_id AS company_agrees,
        production_country IS NOT DISTINCT FROM country AS country_agrees,
        list_sort(list_distinct(coalesce(media_files, [])))
            = list_sort(list_distinct([key[strpos(key, ':') + 1:] FOR key IN map_keys(url_by_media)])) AS urls_agree
    FROM payloads
)
SELECT e.arrival_seq, c.arrival_seq IS NOT NULL AS parsed, c.* EXCLUDE (arrival_seq)
FROM upload_events e LEFT JOIN compared c ON c.arrival_seq = e.arrival_seq"""

INGEST_PROGRESS = """
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS messages, count(*) - messages AS repeats,
    last_offset - first_offset + 1 - messages AS missing, max(broker_ts) AS last_broker_ts
FROM topic_messages GROUP BY topic, partition_id"""

OFFSET_GAPS = """
SELECT topic, partition_id, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER w - 1 AS missing, lag(broker_ts) OVER w AS before_ts, broker_ts AS after_ts
FROM topic_messages
WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0"""

CONSUMER_ASSIGNMENTS = """
WITH newest AS (
    SELECT * FROM consumer_snapshots WHERE source_table = 'listing_feed'
    QUALIFY rank() OVER (PARTITION BY host, consumer_id ORDER BY last_poll_time DESC, num_messages_read DESC) = 1
)
SELECT DISTINCT host, consumer_id, a.topic, a.partition_id, a.current_offset, last_poll_time, num_messages_read
FROM (SELECT *, unnest(assignments) AS a FROM newest) WHERE a IS NOT NULL
ORDER BY host, a.partition_id NULLS FIRST"""

CONSUMER_LAG = """
WITH polls AS (
    SELECT a.topic, a.partition_id, last_poll_time, max(a.current_offset) AS current_offset
    FROM (SELECT last_poll_time, unnest(assignments) AS a FROM consumer_snapshots WHERE source_table = 'listing_feed')
    WHERE a.topic IS NOT NULL AND a.partition_id IS NOT NULL AND a.current_offset >= 0 GROUP BY ALL
),
ends AS (
    SELECT p.*, max(m.msg_offset) + 1 AS end_offset
    FROM polls p LEFT JOIN topic_messages m
        ON m.topic = p.topic AND m.partition_id = p.partition_id AND m.broker_ts <= p.last_poll_time
    GROUP BY ALL
)
SELECT *, CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - current_offset, 0) END AS offset_lag FROM ends"""

CONSUMER_READ_RATES = """
WITH readings AS (
    SELECT host, consumer_id, last_poll_time, max(num_messages_read) AS reading
    FROM consumer_snapshots WHERE source_table = 'listing_feed' GROUP BY ALL
),
intervals AS (
    SELECT *, reading - lag(reading) OVER w AS step,
        epoch_us(last_poll_time) - lag(epoch_us(last_poll_time)) OVER w AS micros
    FROM readings WINDOW w AS (PARTITION BY host, consumer_id ORDER BY last_poll_time)
)
SELECT host, consumer_id, last_poll_time::DATE AS day, sum(if(step < 0, reading, step))::BIGINT AS messages,
    sum(micros) / 1e6 AS elapsed_seconds, count(*) FILTER (step < 0) AS resets, messages / elapsed_seconds AS per_second
FROM intervals WHERE step IS NOT NULL GROUP BY 1, 2, 3"""
