import numpy as np
import pytest

from shelfwatch.llm import neighbours
from shelfwatch.llm.kmeans_tree import build_tree
from tests.llm.corpus import make_df, collect_sorted, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(30, 16))[rng.integers(30, size=count)]
        + 0.6 * rng.normal(size=(count, 16))
    ).astype("f4")


def brute_force_neighbours(vectors, query_id):
    distances = np.sqrt(((vectors.astype(float) - vectors[query_id]) ** 2).sum(axis=1))
    return [
        (int(vec_id), distances[vec_id])
        for vec_id in np.argsort(distances, kind="stable")
        if vec_id != query_id
    ][:10]


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    vectors = generate_clustered_vectors(2000).astype(float)
    tree = build_tree(vectors, branching=4, leaf_size=20)
    for query, leaf in zip(vectors[:20], tree.leaves_of(vectors[:20]), strict=True):
        order = list(tree.best_bins(query))
        assert (
            order[0] == leaf
            and sorted(order) == list(range(len(order)))
            and len(order) >= 100
        )


def test_calibrated_leaf_visits_meet_recall_on_held_out_queries(spark):
    vectors = generate_clustered_vectors(6000)
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df, sample_values=3000 * 16)
    calibration = neighbours.calibrate(index, vectors_df.where("vec_id % 40 = 1"))
    assert sum(index.leaf_sizes.values()) == 6000
    assert (
        calibration.recall >= 0.95
        and calibration.leaf_visits < len(index.leaf_sizes) / 4
    )

    results = neighbours.search(
        index, vectors_df.where("vec_id % 40 = 0"), calibration.leaf_visits
    ).collect()
    expected = {
        (query_id, vec_id): distance
        for query_id in range(0, 6000, 40)
        for vec_id, distance in brute_force_neighbours(vectors, query_id)
    }
    hits = [row for row in results if (row.query_id, row.vec_id) in expected]
    assert len(results) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], rel=1e-14
    )


def test_oversized_leaf_is_split_into_cells_and_ties_break_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 4)
    vectors = generate_clustered_vectors(900) + 1000
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.where("vec_id % 100 = 0"),
        10**6,
        rows_per_cell=64,
    )
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(0, 900, 100)
        for rank, (vec_id, _) in enumerate(brute_force_neighbours(vectors, query_id), 1)
    ]
    assert collect_sorted(result_df.drop("score")) == collect_sorted(expected)


def test_search_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [0.0, 4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, [*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA)
    )
    assert collect_sorted(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df, leaf_visits=1)
    ) == collect_sorted(
        [
            (1, 1, 2, 4.0),
            (1, 2, 3, 5.0),
            (2, 1, 3, 3.0),
            (2, 2, 1, 4.0),
            (3, 1, 2, 3.0),
            (3, 2, 1, 5.0),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_no_candidates(spark, rows):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df)
    assert neighbours.calibrate(index, vectors_df) == (1, 1.0)
    assert neighbours.search(index, vectors_df, 1).isEmpty()
