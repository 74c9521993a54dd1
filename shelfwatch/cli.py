"""Run, query and look after the listing monitor."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame

from shelfwatch.jobs import console, replay, retention
from shelfwatch.operators.messages import encode
from shelfwatch.plans import (
    alerts,
    attempts,
    charts,
    estimates,
    gauges,
    listings,
    messages,
    quality,
    rollups,
    storage,
    streams,
)
from shelfwatch.runtime import session
from shelfwatch.sources import topic
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.rules import build_standard_rules
from shelfwatch.sources.warehouse import MONITOR_TABLES, REPORT_TABLES, Warehouse
from shelfwatch.streaming import live
from shelfwatch.streaming.tables import STREAM_TABLES

_PLAN_MODULES = (
    attempts,
    rollups,
    gauges,
    alerts,
    charts,
    messages,
    storage,
    quality,
    listings,
    streams,
    estimates,
)
_OPTION_TYPES = {int: int, datetime: datetime.fromisoformat}


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query of ``shelfwatch.plans`` by name."""
    return {
        name: query
        for module in _PLAN_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run(options: argparse.Namespace) -> None:
    """Run one query over a folder of input tables."""
    arguments = {
        each.name: getattr(options, each.name)
        for each in _get_query_parameters(options.query)
    }
    _output_result(
        options.query(session("shelfwatch"), options.data, **arguments), options
    )


def _sql(options: argparse.Namespace) -> None:
    """Answer SQL over a warehouse's tables."""
    _output_result(
        console.run_sql(_open_warehouse(options, read_only=True), options.text), options
    )


def _publish(options: argparse.Namespace) -> None:
    """Publish the queued tries of a folder's upload_requests table to the topic."""
    encoded = encode(
        Inputs(session("shelfwatch"), options.data).read("upload_requests")
    )
    if options.kafka:
        topic.write_kafka(encoded, *options.kafka)
    else:
        topic.write_folder(encoded, options.topic_folder)


def _watch(options: argparse.Namespace) -> None:
    """Keep all tables, gauges and alerts current from the topic, until stopped."""
    spark = session("shelfwatch")
    if options.kafka:
        feed = topic.read_kafka(spark, *options.kafka)
    elif options.topic_folder:
        feed = topic.read_folder(spark, options.topic_folder)
    else:
        feed = Inputs(spark, options.data).stream("topic_messages")
    rules = (
        Inputs(spark, options.rules).read("alert_rules")
        if options.rules
        else build_standard_rules(spark)
    )
    upkeep = {"keep_days": options.keep_days, "compact_every": options.compact_every}
    running = [
        live.start_monitor_stream(
            feed,
            live.read_wall_clock_stream(spark),
            rules,
            _open_warehouse(options),
            **upkeep,
        ),
        live.start_ingestion_stream(
            feed, _open_warehouse(options), options.rollups_every, **upkeep
        ),
    ]
    # The query that absorbed the backlog has ended, which is no reason to stop.
    spark.streams.resetTerminated()
    if ended := [query for query in running if not query.isActive]:
        ended[0].awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def _replay(options: argparse.Namespace) -> None:
    """Recover the quarantined messages whose only fault is an integer in quotes."""
    _output_result(replay.replay_quarantine(_open_warehouse(options)), options)


def _expire(options: argparse.Namespace) -> None:
    """Expire old facts or rollups, and report what went and what stays on disk."""
    warehouse = _open_warehouse(options)
    expire = {"facts": retention.expire_facts, "rollups": retention.expire_rollups}[
        options.tables
    ]
    _output_result(expire(warehouse, options.as_of), options)
    _print_leftovers(warehouse)


def _compact(options: argparse.Namespace) -> None:
    """Work the batches of stopped streams into their tables, and report what stays on disk."""
    warehouse = _open_warehouse(options)
    warehouse.compact(*MONITOR_TABLES, *REPORT_TABLES, *STREAM_TABLES)
    _print_leftovers(warehouse)


def _open_warehouse(options: argparse.Namespace, read_only: bool = False) -> Warehouse:
    return Warehouse(session("shelfwatch"), options.warehouse, read_only)


def _print_leftovers(warehouse: Warehouse) -> None:
    leftovers = warehouse.leftovers()
    print(
        f"{sum(leftovers.values())} bytes are no longer in any table. Removing these folders frees them:"
    )
    for folder, size in leftovers.items():
        print(f"{size}\t{folder}")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=80, vertical=options.vertical)


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    shown.add_argument("--rows", type=int, default=20, help="how many rows to print")
    shown.add_argument(
        "--vertical", action="store_true", help="print one column per line"
    )
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--warehouse", metavar="FOLDER", required=True)

    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[argparse.Namespace], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"),
            help=_get_docstring_summary(action),
            parents=parents,
        )
        added.set_defaults(command=action)
        return added

    queries = command(_run).add_subparsers(required=True, metavar="QUERY")
    for name, query in get_queries().items():
        run = queries.add_parser(
            name,
            help=_get_docstring_summary(query),
            description=inspect.getdoc(query),
            parents=[shown],
        )
        run.set_defaults(query=query)
        run.add_argument(
            "--data", metavar="FOLDER", required=True, help="the folder of input tables"
        )
        for each in _get_query_parameters(query):
            kind = _OPTION_TYPES.get(
                (*get_args(each.annotation), each.annotation)[0], str
            )
            run.add_argument(
                f"--{each.name.replace('_', '-')}", type=kind, default=each.default
            )

    command(_sql, stored, shown).add_argument("text")

    publish = command(_publish)
    watch = command(_watch, stored)
    target, feed = (
        each.add_mutually_exclusive_group(required=True) for each in (publish, watch)
    )
    for choice in (target, feed):
        choice.add_argument("--kafka", nargs=2, metavar=("BROKERS", "TOPIC"))
        choice.add_argument(
            "--topic-folder",
            metavar="FOLDER",
            help="a folder that stands in for the topic",
        )
    publish.add_argument(
        "--data", metavar="FOLDER", required=True, help="the folder of input tables"
    )
    feed.add_argument(
        "--data",
        metavar="FOLDER",
        help="follow the topic_messages table of this folder",
    )
    watch.add_argument(
        "--rules",
        metavar="FOLDER",
        help="use this folder's alert_rules table, not the standard rules",
    )
    watch.add_argument(
        "--keep-days",
        type=int,
        help="remove the raw facts of a day this long after its end",
    )
    watch.add_argument(
        "--rollups-every",
        default="1 minute",
        metavar="INTERVAL",
        help="trigger of facts and rollups",
    )
    watch.add_argument(
        "--compact-every",
        type=int,
        default=60,
        metavar="BATCHES",
        help="0 never compacts",
    )

    command(_replay, stored, shown)

    expire = command(_expire, stored, shown)
    expire.add_argument("tables", choices=["facts", "rollups"])
    expire.add_argument("--as-of", type=datetime.fromisoformat, required=True)

    command(_compact, stored)
    return parser
