"""Tests that compare iterative (fixed-point) queries with brute-force Python implementations."""

import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from shelfwatch.operators.components import connected_components
from shelfwatch.operators.control import compute_trimmed_limits
from shelfwatch.plans import charts, listings
from shelfwatch.plans.common_sql import STORED_FACTS_CTES, WITH_ATTEMPTS
from tests.compare import assert_rows, records, rows_of, run_sql


def merge_overlapping_sets(node_sets):
    """Merge overlapping sets transitively and return the resulting disjoint groups."""
    groups = []
    for nodes in map(set, node_sets):
        groups = [group for group in groups if not group & nodes] + [
            nodes.union(*(group for group in groups if group & nodes))
        ]
    return groups


def compute_expected_limits(rows):
    """Yield control limits per origin from (origin, duration) rows using iterative three-sigma clipping."""
    for origin in {origin for origin, _ in rows}:
        history = [
            [
                Fraction(duration)
                for row_origin, duration in rows
                if row_origin == origin
            ]
        ]
        while len(history) == 1 or history[-1] != history[-2]:
            mean, variance = statistics.mean(history[-1]), statistics.pvariance(
                history[-1]
            )
            history.append(
                [
                    duration
                    for duration in history[-1]
                    if (duration - mean) ** 2 <= 9 * variance
                ]
            )
        yield origin, len(history[0]), len(history[-1]), len(history) - 2, float(
            mean
        ), variance**0.5, mean + 3 * variance**0.5


@pytest.mark.parametrize(
    "edges_per_buffer", [0, 1_000_000], ids=["stars only", "with contraction"]
)
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_buffer):
    rng = Random(5)
    chain_edges = list(pairwise(rng.sample(range(-40, 40), 80)))
    star_edges = [(2**63 - 1, leaf) for leaf in range(100, 160)]
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (500, 500)]
    expected = [
        (node, min(group))
        for group in merge_overlapping_sets(edges)
        if len(group) > 1
        for node in group
    ]
    assert_rows(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_buffer
        ),
        expected,
    )


def test_shared_media_groups(spark, mixed_dir):
    uploads = records(run_sql(mixed_dir, f"WITH {STORED_FACTS_CTES} FROM uploads"))
    items_by_url = defaultdict(set)
    for upload in uploads:
        for url in upload["url_by_media"]:
            items_by_url[url].add(upload["item_id"])
    expected = [
        (
            item_id,
            min(group),
            len(group),
            len(
                {
                    upload["company_id"]
                    for upload in uploads
                    if upload["item_id"] in group
                }
            ),
        )
        for group in merge_overlapping_sets(
            item_ids for item_ids in items_by_url.values() if len(item_ids) > 1
        )
        for item_id in group
    ]
    assert_rows(listings.shared_media_groups(spark, mixed_dir), expected)


def test_trimmed_control_limits(spark, mixed_dir):
    rows = rows_of(
        run_sql(
            mixed_dir,
            f"{WITH_ATTEMPTS} SELECT origin, attempt FROM attempts WHERE is_created",
        )
    )
    assert_rows(
        charts.trimmed_control_limits(spark, mixed_dir),
        list(compute_expected_limits(rows)),
    )


@pytest.mark.parametrize(
    "times_per_task", [0, 21], ids=["all in jobs", "handed to a task midway"]
)
def test_trimmed_limits_match_reference_when_histogram_exceeds_task_limit(
    spark, times_per_task
):
    groups = {
        "nested": [*range(20), 200, -5_000, 10**9],
        "exactly three deviations": [0] * 9 + [10],
        "single": [4],
    }
    rows = [(origin, duration) for origin in groups for duration in groups[origin]]
    attempts_df = spark.createDataFrame(
        rows, "origin string, attempt bigint"
    ).selectExpr("*", "true AS is_created")
    assert_rows(
        compute_trimmed_limits(attempts_df, times_per_task),
        list(compute_expected_limits(rows)),
    )
