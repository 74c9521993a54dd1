"""Synthetic edge-case rows covering day and tick boundaries, type limits, key collisions and JSON parsing.

IDs and timestamps are sampled from small pools so that redeliveries, ties and items with multiple
sellers are common. The malformed messages and payloads are intentional.
"""

import json
import math
from datetime import timedelta
from random import Random

from shelfwatch.functions.clock import DAY, HOUR, MINUTE, SECOND
from tests.builders import (
    at,
    event,
    make_message,
    ns_to_datetime,
    ns,
    make_rule,
    sample,
)

_BOUNDARY_TIMESTAMPS = [
    ns(text)
    for text in (
        "2024-02-01",
        "2025-01-01",
        "2025-01-27",
        "2025-01-31 18:00",
        "2025-02-01",
        "2025-02-02 12:00",
        "2025-02-03",
        "2025-02-03 12:00",
    )
]
_OFFSETS_NS = [
    0,
    0,
    1,
    -1,
    999,
    -999,
    SECOND - 1,
    SECOND,
    10 * SECOND,
    -10 * SECOND,
    -15 * SECOND,
    -MINUTE,
    -MINUTE - 1,
    10 * MINUTE,
    -HOUR,
]
_ITEM_IDS = [0, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 2**63 - 1]
_URLS = [
    "https://cdn.example/a.jpg",
    "https://CDN.Example:8443/b.JPG",
    "https://cdn.example?x=1.5",
    "ftp://İ.example#top",
    "https:///nowhere.",
    "no-dot",
    "",
    "a:b://c.example/d://e",
]
_MALFORMED_MESSAGES = [
    None,
    "",
    " \t\r\n",
    "{oops",
    "{} {}",
    '{"item_id": 1}]',
    "[{}]",
    "null",
    "12",
    '{"item_id": "12"}',
    '{"item_id": 9223372036854775808}',
    '{"ts_ns": -1}',
    '{"up_ts": 1.0}',
    '{"media": []}',
    '{"media": {"image": -1}}',
    '{"url_by_media": {"a": "1"}}',
]
_PAYLOADS = [
    "",
    "{}",
    "[]",
    '{"info": "cut',
    '{"info": 5}',
    '{"info": null, "production_country": null, "company_id": null, "media_files": null}',
    '{"company_id": "10"}',
    '{"company_id": -3, "other": [1]}',
    '{"media_files": [1]}',
    '{"media_files": "a"}',
    '{"media_files": [null]} x',
]


def tables(seed: int = 1, num_tries: int = 240) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = Random(seed)
    uploads = _generate_tries(rng, num_tries)
    matching_statuses = [
        _generate_try(rng, upload["item_id"], upload["ts"])
        for upload in uploads
        if upload["item_id"] != 9 and rng.random() < 0.8
    ]
    return {
        "item_uploads": uploads,
        "item_statuses": matching_statuses
        + [_generate_try(rng, item_id, ns("2025-01-02")) for item_id in (1, 12)],
        "upload_events": _generate_tries(rng, num_tries),
        "topic_messages": _generate_messages(rng, num_tries // 2),
        "upload_requests": _generate_tries(rng, 40),
        "item_stat_writes": _generate_stat_writes(rng),
        "metric_samples": _generate_samples(rng),
        "alert_rules": [
            make_rule("Load", "load", ">", 1, 30),
            make_rule("calm", "load", "<", 2, 0),
            make_rule("unfed", "absent", "==", 0, 15),
            make_rule("any", "failure_rate", ">", -1, 20),
        ],
        "consumer_snapshots": _generate_snapshots(rng),
    }


def _generate_tries(rng: Random, count: int) -> list[dict]:
    rows = [
        _generate_try(
            rng,
            rng.choice(_ITEM_IDS),
            rng.choice(_BOUNDARY_TIMESTAMPS) + rng.choice(_OFFSETS_NS),
        )
        for _ in range(count // 2)
    ]
    rows += [
        _generate_try(
            rng,
            100 + rng.randrange(count // 5),
            rng.choice(_BOUNDARY_TIMESTAMPS) + rng.choice(_OFFSETS_NS),
        )
        for _ in range(count // 4)
    ]
    rows += [
        _generate_try(rng, row["item_id"], row["ts"])
        for row in rng.choices(rows, k=count // 4)
    ]
    rows.append(_generate_try(rng, 3, 0))
    rng.shuffle(rows)
    return rows


def _generate_try(rng: Random, item_id: int, ts: int) -> dict:
    is_created = rng.random() < 0.3
    urls = rng.choices(_URLS, k=rng.randrange(4))
    country = rng.choice(["RU", "RU", None, None, "CN", "", "ru", "ＲＵ", "US\n"])
    payload = {
        "info": 'é\n"',
        "company_id": 10,
        "production_country": country,
        "media_files": [*urls, None],
    }
    return event(
        item_id,
        ts,
        received_at=ns_to_datetime(
            ts
            + rng.choice(
                [0, 0, 0, -1000, SECOND, MINUTE, HOUR, DAY - 1000, DAY, 3 * DAY]
            )
        ),
        company_id=rng.choice([0, 9, 10, 10, 10, 100]),
        category_id=rng.choice([0, 7, 7, 7, 8]),
        origin=rng.choice(["upload/ui", "upload/ui", "upload/api", "", "Upload/UI "]),
        media=rng.choice(
            [
                {},
                {"image": 0},
                {"image": 2, "video": 1},
                {"video": 1, "image": 2},
                {"": 3},
            ]
        ),
        country=country,
        url_by_media={
            rng.choice(["jpg:", "jpg:", ":", ""]) + url: rng.randrange(3)
            for url in urls
        },
        event=rng.choice(["SAVE", "UPDATE", "ERROR", "error", ""]),
        is_created=is_created,
        up_ts=max(
            0,
            rng.choice(
                [0, ts - 1_500_000_000, ts + 7_900_000_001, ts + 2 * MINUTE]
                + [0] * (0 if is_created else 12)
            ),
        ),
        data=rng.choice([json.dumps(payload)] * 6 + _PAYLOADS),
        info=rng.choice(
            [None, "", 'a "quoted"\r\nline\\', "новый 商品 🙂\x85\N{LINE SEPARATOR}"]
        ),
        media_files=rng.choice([None, urls, [*urls, None, *urls]]),
    )


def _generate_messages(rng: Random, count: int) -> list[dict]:
    flags = [True, False, 0, 1, 2, -1, "1", "0", "true", "no", None]
    values = [
        {
            name: value
            for name, value in (row | {"is_created": rng.choice(flags)}).items()
            if rng.random() < 0.95
        }
        for row in _generate_tries(rng, count)
    ]
    values += [
        "{}",
        ' {"origin": 5, "country": null, "media": null} ',
        *_MALFORMED_MESSAGES,
    ]
    offsets = rng.sample(
        [*range(-3, 70), *range(2**20 - 60, 2**20 + 60), 2**40], len(values)
    )
    rows = [
        make_message(
            value,
            msg_offset=offset,
            topic=rng.choice(["made_up", "made_up", "Made_up"]),
            partition_id=rng.choice([0, 0, 0, 1]),
            broker_ts=at("2025-02-01") + timedelta(minutes=rng.randrange(-3, 3) * 7),
        )
        for value, offset in zip(values, offsets, strict=True)
    ]
    return rows + rng.choices(rows, k=20)


def _generate_stat_writes(rng: Random) -> list[dict]:
    item_ids = [
        -10_000_000,
        -9_999_999,
        -1,
        0,
        9_999_999,
        10_000_000,
        10_000_001,
        2**63 - 1,
    ]
    return [
        event(
            rng.choice(item_ids),
            0,
            written_at=at("2025-01-27")
            + timedelta(microseconds=rng.choice([-1, 0, 1])),
            stat=rng.choice(["", "{", "x"]),
        )
        for _ in range(20)
    ]


def _generate_samples(rng: Random) -> list[dict]:
    rows = []
    for deployment_id in (-1, -2):
        offset_seconds = 0.0
        for _ in range(120):
            offset_seconds += rng.choice([15] * 12 + [5, 15.000001, 30, 3300])
            for metric, segment in (
                ("load", None),
                ("load", ""),
                ("created_items", "RU"),
                ("created_items", "Global"),
                ("created_items", "ru"),
            ):
                if rng.random() < 0.8:
                    rows.append(
                        sample(
                            offset_seconds,
                            rng.choice([0, 0, 0, 1, 2, 2, 3, 3, None, math.nan]),
                            metric,
                            segment=segment,
                            deployment_id=deployment_id,
                        )
                    )
    rows += rng.choices(rows, k=50)
    rng.shuffle(rows)
    return rows


def _generate_snapshots(rng: Random) -> list[dict]:
    def generate_assignment() -> dict | None:
        assignment = {
            "topic": rng.choice(["made_up", "made_up", "other", None]),
            "partition_id": rng.choice([0, 0, 1, None]),
            "current_offset": rng.choice([None, -1001, 0, 50, 2**41]),
        }
        return rng.choice([assignment] * 6 + [None])

    rows = [
        {
            "host": rng.choice(["a", "A", "b"]),
            "consumer_id": rng.choice(["1", "2"]),
            "source_table": rng.choice(["listing_feed"] * 5 + ["Listing_feed"]),
            "assignments": [generate_assignment() for _ in range(rng.randrange(4))],
            "last_poll_time": at("2025-02-01")
            + timedelta(minutes=rng.choice([-3000, -22, -21, -7, 0, 1, 14])),
            "num_messages_read": rng.choice([0, 5, 5, 90]),
        }
        for _ in range(80)
    ]
    return rows + rows[:10]
