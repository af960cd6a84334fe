import numpy as np
import pytest

from staycast.llm.sharding import (
    assign_slots,
    jump_hash,
    find_moved_rows,
    shard_of,
    write_shards,
)
from tests.llm.support import make_documents_df
from tests.support import group_rows_by, collect_dicts

KEYS = np.random.default_rng(6).integers(-(2**63), 2**63, 50_000)
ROWS = [
    *((doc_id, "text") for doc_id in range(300)),
    *[(7, "copy")] * 150,
    (None, "no id"),
    (None, None),
]


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 24, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(shards):
    assert jump_hash(KEYS[:500], shards).tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:500].tolist()
    ]


def test_adding_a_shard_rebalances_by_moving_keys_only_to_the_new_shard():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert set(after[before != after]) == {24}
    assert np.bincount(after) == pytest.approx(len(KEYS) / 25, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, cramped):
    assigned_df = assign_slots(make_documents_df(cramped, ROWS), "doc_id", 5, ["text"])
    rows = collect_dicts(assigned_df.select("doc_id", "text", "shard", "slot"))
    assert set(assigned_df.columns) == set(
        make_documents_df(spark, []).columns
    ) and len(rows) == len(ROWS)
    assert len(group_rows_by(rows, "doc_id", "shard")) == len(
        group_rows_by(rows, "doc_id")
    )
    for shard_rows in group_rows_by(rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    rerun_df = assign_slots(
        make_documents_df(spark, ROWS[::-1]), "doc_id", 5, ["text"]
    ).select("doc_id", "text", "shard", "slot")
    assert group_rows_by(collect_dicts(rerun_df), "shard", "slot") == group_rows_by(
        rows, "shard", "slot"
    )


def test_applying_moved_rows_to_written_shards_matches_full_reshard(spark, tmp_path):
    urls_df = spark.range(2_000).selectExpr("string(id) AS url")
    write_shards(urls_df, "url", 3, str(tmp_path / "shards"))
    stored = dict(spark.read.parquet(str(tmp_path / "shards")).collect())
    moved = dict(
        find_moved_rows(urls_df, "url", 3, 4).select("url", "new_shard").collect()
    )
    assert stored | moved == dict(urls_df.select("url", shard_of("url", 4)).collect())
    assert len(moved) == pytest.approx(500, abs=70)


def test_empty_input_returns_no_slots(spark):
    assert assign_slots(make_documents_df(spark, []), "doc_id", 5).collect() == []
