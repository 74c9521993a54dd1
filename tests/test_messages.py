"""Tests for decoding and encoding topic messages. All messages are synthetic, and many are deliberately malformed."""

import json
from collections import Counter
from pathlib import Path

from shelfwatch.jobs.replay import replay_quarantine
from shelfwatch.plans import messages, streams, streams_sql
from shelfwatch.sources import topic
from shelfwatch.sources.schemas import EVENT_FIELDS
from shelfwatch.sources.warehouse import REJECTED_MESSAGES, STATUSES, UPLOADS
from tests.builders import at, event, make_message, read_tables, write_tables
from tests.compare import assert_matches_sql, assert_rows, records
from tests.failures import stopped_at_rename, expect_publish_failure

REJECTED = {
    None: "empty",
    " \t\r\n": "empty",
    "\N{NO-BREAK SPACE}": "not_object",
    "{oops": "not_object",
    "{'item_id': 1}": "not_object",
    '{"item_id": 1,}': "not_object",
    '{"item_id": 01}': "not_object",
    '{"other": NaN}': "not_object",
    '{"origin": "raw\ttab"}': "not_object",
    "{} trailing": "not_object",
    "{},{}": "not_object",
    '{},{"_seal":"0"}]}': "not_object",
    "[{}]": "not_object",
    '"{}"': "not_object",
    "null": "not_object",
    '{"item_id": "12", "cut": ': "not_object",
    '{"item_id": "12"}': "bad_field",
    '{"item_id": ""}': "bad_field",
    '{"item_id": true}': "bad_field",
    '{"item_id": 1e3}': "bad_field",
    '{"item_id": 18446744073709551615}': "bad_field",
    '{"company_id": -1}': "bad_field",
    '{"media": ""}': "bad_field",
    '{"media": {"image": null}}': "bad_field",
    '{"media": {"image": 1.5}}': "bad_field",
}

DECODED = {
    "{}": {
        "ts_ns": 0,
        "origin": "",
        "media": {},
        "country": None,
        "is_created": False,
        "data": "",
    },
    '\n {"item_id": 9223372036854775807}\t': {"item_id": 2**63 - 1},
    '{"Item_Id": "ignored", "_seal": [1], "broken": {}}': {"item_id": 0},
    '{"origin": 123456789012345678901234567890, "country": " ru"}': {
        "origin": "123456789012345678901234567890",
        "country": " ru",
    },
    '{"origin": 12345678.5, "country": 0.12345678901234567890123, "event": 1.50, "data": -1e999, "origin_id": "2.0"}': {
        "origin": "12345678.5",
        "country": "0.12345678901234567890123",
        "event": "1.50",
        "data": "-1e999",
        "origin_id": "2.0",
    },
    '{"media": {"a": 1, "b": 0, "a": 2}}': {"media": {"b": 0, "a": 2}},
    **{
        f'{{"is_created": {flag}}}': {"is_created": True}
        for flag in ("true", '"true"', "1", "2", "-1", '"10"', "9" * 30)
    },
    **{
        f'{{"is_created": {flag}}}': {"is_created": False}
        for flag in ("false", "0", '"0"', "0.5", '"yes"', '"1\\n"', "[1]", "{}")
    },
}


def test_every_message_is_decoded_or_rejected_with_reason(spark, tmp_path):
    values = [*REJECTED, *DECODED]
    data_dir = write_tables(
        tmp_path,
        topic_messages=[
            make_message(value, msg_offset=offset)
            for offset, value in enumerate(values)
        ]
        * 2,
    )
    rejected = records(messages.rejected_messages(spark, data_dir))
    decoded = records(messages.decode_messages(spark, data_dir))
    assert {row["value"]: row["reason"] for row in rejected} == REJECTED
    assert len(rejected) + len(decoded) == len(values)
    for row in decoded:
        expected = DECODED[values[row["msg_offset"]]]
        assert {name: row[name] for name in expected} == expected


def test_published_messages_match_upload_requests(spark, mixed_dir, tmp_path):
    requests = {
        row["request_seq"]: row
        for row in read_tables(Path(mixed_dir))["upload_requests"]
    }
    published = records(
        messages.publish_events(spark, mixed_dir, str(tmp_path / "topic"))
    )
    lines = [
        line
        for file in (tmp_path / "topic").glob("*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert Counter(lines) == Counter(row["value"] for row in published)
    assert sorted(row["request_seq"] for row in published) == sorted(requests)
    for row in published:
        request, message = requests[row.pop("request_seq")], json.loads(
            row.pop("value")
        )
        urls = [url for url in request["media_files"] or [] if url is not None]
        payload = {
            "info": request["info"],
            "company_id": request["company_id"],
            "production_country": request["country"],
            "media_files": urls,
        }
        expected = request | {
            "media": dict(request["media"]),
            "up_ts": request["up_ts"] or 0,
            "url_by_media": Counter(f"{url.rpartition('.')[2]}:{url}" for url in urls),
            "media_files": urls,
            "data": payload,
        }
        assert message | {"data": json.loads(message["data"])} == {
            name: expected[name] for name in EVENT_FIELDS
        }
        assert row == {name: expected[name] for name in row}


def test_publish_and_ingest_handles_failures_and_redelivery(
    spark, mixed_dir, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(topic, "MESSAGES_PER_FILE", 7)
    requests = read_tables(Path(mixed_dir))["upload_requests"]
    requests += [
        *(event(1, 5, company_id=company_id) for company_id in range(30)),
        event(1, 5, company_id=-1),
    ]
    data_dir = write_tables(tmp_path / "inputs", upload_requests=requests[::-1])
    topic_dir = str(tmp_path / "a topic")
    for injected_failure in (
        stopped_at_rename("/publication="),
        expect_publish_failure(STATUSES.name),
    ):
        with injected_failure:
            streams.publish_and_ingest(spark, data_dir, topic_dir, warehouse.root)
    result_df = streams.publish_and_ingest(spark, data_dir, topic_dir, warehouse.root)
    assert_matches_sql(result_df, data_dir, streams_sql.PUBLISH_AND_INGEST)
    assert_rows(result_df.where("item_id = 1 AND ts = 5").select("company_id"), [(29,)])
    assert (
        warehouse.rows(REJECTED_MESSAGES)
        .where("""contains(value, '"company_id":-1,')""")
        .count()
        == 2
    )


def test_replay_recovers_quoted_integers_and_resumes_after_failure(
    spark, tmp_path, warehouse
):
    unrecoverable = [
        '{"item_id": ""}',
        '{"item_id": "-1"}',
        '{"item_id": "1 "}',
        f'{{"up_ts": "{2**63}"}}',
        "{",
        None,
    ]
    values = [
        {"item_id": "1", "company_id": 11},
        {"item_id": 1, "company_id": 12},
        {"item_id": 2, "company_id": 21},
        {
            "item_id": "002",
            "company_id": "22",
            "media": {"image": "3"},
            "is_created": 1,
            "up_ts": None,
        },
        {"item_id": "3", "up_ts": 1.0},
        *unrecoverable,
    ]
    raw_messages = [
        make_message(value, msg_offset=offset) for offset, value in enumerate(values)
    ]
    streams.stream_ingest(
        spark,
        write_tables(tmp_path / "inputs", topic_messages=raw_messages * 2),
        warehouse.root,
    )
    with expect_publish_failure(REJECTED_MESSAGES.name):
        replay_quarantine(warehouse)
    assert_rows(
        replay_quarantine(warehouse).select(
            "msg_offset", "outcome", "item_id", "company_id", "is_created"
        ),
        [(0, "superseded", 1, 12, False), (3, "stored", 2, 22, True)]
        + [(offset, "rejected", None, None, None) for offset in range(4, 11)],
    )
    assert_rows(
        warehouse.rows(UPLOADS).select("company_id", "media"),
        [(12, {}), (22, {"image": 3})],
    )
    assert_rows(
        warehouse.rows(REJECTED_MESSAGES).select("value"),
        [(row["value"],) for row in raw_messages[4:]],
    )

    files_before = [
        warehouse.rows(spec).inputFiles()
        for spec in (UPLOADS, STATUSES, REJECTED_MESSAGES)
    ]
    assert replay_quarantine(warehouse).count() == 7
    assert [
        warehouse.rows(spec).inputFiles()
        for spec in (UPLOADS, STATUSES, REJECTED_MESSAGES)
    ] == files_before


def test_converts_kafka_records_to_topic_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, "{ü}".encode(), "made_up", 3, 41, at("2025-01-01"))], schema
    )
    expected = {
        "msg_offset": 41,
        "topic": "made_up",
        "partition_id": 3,
        "broker_ts": at("2025-01-01").replace(tzinfo=None),
        "value": "{ü}",
    }
    assert records(topic.from_kafka_records(kafka_df)) == [expected]
