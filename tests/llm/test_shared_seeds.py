from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwatch.llm import shared_seeds
from shelfwatch.llm.seeds import seed_rows, compute_seeds
from tests.llm.corpus import documents, generate_text

FIELDS = ["doc_id", "position", "seed", "count", "source_doc_id", "source_position"]


def test_seeds_are_counted_across_blocks_and_hot_seed_does_not_skew_buckets(
    spark, monkeypatch
):
    def extract_all_seeds(batch):
        seeds = compute_seeds(batch["text"], 3)
        return seed_rows(batch["doc_id"], "doc_id", seeds, np.arange(len(seeds.values)))

    def map_slices_spy(*args):
        captured_dfs.append(original_map_slices(*args))
        return captured_dfs[-1]

    captured_dfs = []
    original_map_slices = shared_seeds.map_slices
    monkeypatch.setattr(shared_seeds, "map_slices", map_slices_spy)
    monkeypatch.setattr(shared_seeds, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(shared_seeds, "BUCKET_BYTES", 5000)
    texts = [
        f"{generate_text(n, 20 + n % 7)} {generate_text(1000 + n % 40, 10)} {'la ' * 100}"
        for n in range(150)
    ]
    texts += [
        None,
        "",
        "? " * 6000,
        "! " * 6000,
        f"{generate_text(2000, 5)} {generate_text(2000, 5)}",
    ]
    rows = [(2**40 * (75 - n), text) for n, text in enumerate(texts)]
    docs = documents(spark, rows).select("doc_id", "text").repartition(3)

    locations_by_seed = defaultdict(list)
    batch = pa.record_batch({"doc_id": [row[0] for row in rows], "text": texts})
    for row in pa.record_batch(extract_all_seeds(batch)).to_pylist():
        locations_by_seed[row["seed"]].append((row["doc_id"], row["position"]))
    expected = [
        (*location, seed, len(locations), *min(locations))
        for seed, locations in locations_by_seed.items()
        if len(locations) > 1
        for location in locations
    ]
    shared_table = (
        shared_seeds.find_shared_seeds(docs, extract_all_seeds)
        .toArrow()
        .sort_by("doc_id")
    )
    assert shared_seeds.unpack_seeds(shared_table)[0][FIELDS].tolist() == sorted(
        expected
    )
    assert shared_table["doc_id"].to_pylist() == sorted({row[0] for row in expected})

    bucket_sizes = [
        row[1]
        for row in captured_dfs[0]
        .groupBy("bucket")
        .agg(F.sum(F.length("seeds")))
        .collect()
    ]
    assert len(bucket_sizes) > 10 and max(bucket_sizes) < 1.5 * min(bucket_sizes)
