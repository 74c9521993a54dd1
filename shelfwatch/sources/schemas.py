"""Explicit schemas for the upload event and the input tables. Schema inference is never used."""

# The fields of an upload event's message payload.
EVENT_FIELDS = {
    "ts_ns": "bigint",
    "item_id": "bigint",
    "company_id": "bigint",
    "category_id": "bigint",
    "origin": "string",
    "media": "map<string,bigint>",
    "country": "string",
    "url_by_media": "map<string,bigint>",
    "event": "string",
    "attempt_id": "string",
    "request_id": "string",
    "up_ts": "bigint",
    "is_created": "boolean",
    "origin_id": "string",
    "data": "string",
}


def to_ddl(fields: dict[str, str]) -> str:
    """Format field names and types as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


UPLOAD_SCHEMA = """ts bigint, item_id bigint, company_id bigint, category_id bigint, origin string,
    media map<string,bigint>, country string, url_by_media map<string,bigint>"""
STATUS_SCHEMA = "ts bigint, item_id bigint, is_created boolean, up_ts bigint"
SAMPLE_SCHEMA = "eval_ts timestamp, metric string, segment string, value double"

INPUT_SCHEMAS = {
    "item_uploads": f"arrival_seq bigint, {UPLOAD_SCHEMA}",
    "item_statuses": f"arrival_seq bigint, {STATUS_SCHEMA}",
    "upload_events": f"arrival_seq bigint, received_at timestamp, {to_ddl(EVENT_FIELDS)}",
    "topic_messages": "msg_offset bigint, topic string, partition_id int, broker_ts timestamp, value string",
    "upload_requests": """request_seq bigint, ts_ns bigint, item_id bigint, company_id bigint,
        category_id bigint, origin string, media map<string,bigint>, country string, event string,
        attempt_id string, request_id string, up_ts bigint, is_created boolean, origin_id string,
        info string, media_files array<string>""",
    "item_stat_writes": "arrival_seq bigint, written_at timestamp, item_id bigint, stat string",
    "metric_samples": f"deployment_id bigint, {SAMPLE_SCHEMA}",
    "alert_rules": """alert string, metric string, op string, threshold double, for_seconds bigint,
        severity string, component string, summary string, description string""",
    "consumer_snapshots": """host string, consumer_id string, source_table string,
        assignments array<struct<topic:string,partition_id:int,current_offset:bigint>>,
        last_poll_time timestamp, num_messages_read bigint""",
}
