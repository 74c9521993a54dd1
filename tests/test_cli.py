"""Tests for the command-line interface."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from shelfwatch.cli import get_queries, main
from shelfwatch.sources import topic
from shelfwatch.streaming import upserts
from tests.builders import event, ns, write_tables, write_tries
from tests.compare import assert_rows, records


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(get_queries()) <= set(capsys.readouterr().out.split())


def test_store_expire_and_query_warehouse(spark, tmp_path, warehouse, capsys):
    data_dir = write_tries(
        tmp_path / "inputs",
        [
            event(1, ns("2025-01-01")),
            event(2, ns("2025-01-05")),
            event(3, ns("2025-01-09")),
        ],
    )
    main(
        [
            "run",
            "fact_retention",
            "--data",
            data_dir,
            "--output",
            warehouse.root,
            "--as-of",
            "2025-01-03",
        ]
    )
    main(
        [
            "expire",
            "facts",
            "--warehouse",
            warehouse.root,
            "--as-of",
            "2025-01-06T03:00+03:00",
        ]
    )
    stdout = capsys.readouterr().out
    leftovers = warehouse.leftovers()
    assert len(leftovers) == 2 and all(
        f"{size}\t{folder}" in stdout for folder, size in leftovers.items()
    )
    main(
        [
            "sql",
            "--warehouse",
            warehouse.root,
            "--save",
            str(tmp_path / "result"),
            "SELECT item_id FROM uploads",
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [(3,)])


def test_publish_ingest_and_compact(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "inputs", upload_requests=[event(1, ns("2025-01-01"))]
    )
    main(["publish", "--data", data_dir, "--topic-folder", str(tmp_path / "topic")])
    upserts.ingest(
        topic.read_folder(spark, str(tmp_path / "topic")), warehouse
    ).awaitTermination()
    main(["compact", "--warehouse", warehouse.root])
    assert_rows(
        spark.read.parquet(f"{warehouse.root}/statuses").select("item_id", "yyyymmdd"),
        [(1, 20250101)],
    )


def test_publishing_to_kafka_sends_values_without_keys(spark, tmp_path):
    data_dir = write_tables(tmp_path, upload_requests=[event(1, ns("2025-01-01"))])
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        main(
            [
                "publish",
                "--data",
                data_dir,
                "--kafka",
                "broker.invalid:9092",
                "listing_events",
            ]
        )
    [row] = records(mock_save.call_args.args[0]._df)
    assert list(row) == ["value"] and json.loads(row["value"])["item_id"] == 1
