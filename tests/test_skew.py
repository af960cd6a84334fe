import random

import pytest

from staycast.operators import skew
from staycast.operators.duplicates import dedup_keep_first, find_duplicate_rows
from staycast.settings import HOT_KEY_ROWS
from staycast.sources.small import create_local_df
from tests.support import (
    assert_same_rows,
    column,
    group_rows_by,
    get_physical_plan,
    collect_dicts,
    new_session_with_conf,
)

SCAN_OPERATIONS = {
    "before": skew.previous_non_null("value"),
    "after": skew.next_non_null("value"),
    "total": skew.sum_preceding("value"),
}


def reference_scan(rows: list[dict]) -> list[dict]:
    result = []
    for group in group_rows_by(rows, "key").values():
        group.sort(key=lambda row: row["place"])
        for index, row in enumerate(group):
            preceding, following = (
                [other["value"] for other in window_rows if other["value"] is not None]
                for window_rows in (group[:index], group[index + 1 :])
            )
            result.append(
                row
                | {
                    "before": [None, *preceding][-1],
                    "after": [*following, None][0],
                    "total": sum(preceding),
                }
            )
    return result


@pytest.mark.parametrize("hot", [[], ["a"], ["a", "b", "c", "absent"]])
@pytest.mark.parametrize("filled_share", [0.01, 0.7])
def test_window_aggregates_match_reference_for_any_hot_keys(
    cluster_like, hot, filled_share
):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("aaabbcd"),
            position,
            rng.randint(-5, 5) if rng.random() < filled_share else None,
        )
        for position in rng.sample(range(600), 600)
    ]
    df = create_local_df(cluster_like, rows, "key string, place int, value int")
    assert_same_rows(
        skew.with_window_aggregates(df, ["key"], ["place"], SCAN_OPERATIONS, hot),
        reference_scan(collect_dicts(df)),
    )


def test_find_hot_keys_returns_keys_above_threshold(spark):
    session = new_session_with_conf(spark, {HOT_KEY_ROWS.setting: 5_000})
    df = session.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 50 END AS key"
    )
    assert skew.find_hot_keys(df, "key") == [-1]


def test_find_hot_keys_ignores_uniformly_large_keys(spark):
    session = new_session_with_conf(spark, {HOT_KEY_ROWS.setting: 10})
    assert (
        skew.find_hot_keys(session.range(90_000).selectExpr("id % 3000 AS key"), "key")
        == []
    )


def test_window_aggregates_split_hot_key_across_partitions(spark):
    session = new_session_with_conf(spark, {"spark.sql.shuffle.partitions": 16})
    df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS place", "1 AS value"
    )
    result_df = skew.with_window_aggregates(
        df, ["key"], ["place"], SCAN_OPERATIONS, hot=[-1]
    ).selectExpr("*", "spark_partition_id() AS task")
    rows_by_partition = group_rows_by(
        (row for row in collect_dicts(result_df) if row["key"] == -1), "task"
    )
    assert max(map(len, rows_by_partition.values())) < 1_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    facts_df = cluster_like.range(600).selectExpr(
        "id", "if(id % 3 < 2, -(id % 3), nullif(id, 5)) AS key"
    )
    lookup_df = cluster_like.range(100).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.salted_join(
        facts_df, lookup_df, "key", hot=[0, -1], spread_by="id", how=how
    )
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_lookup_join_splits_skewed_partition(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    session = new_session_with_conf(spark, conf)
    facts_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = skew.lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
    assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture
def copies(cluster_like):
    rows = [("a", None, 1), ("a", "y", 2), ("a", "x", 3), ("b", None, 4)] + [
        ("hot", "x", 5)
    ] * 500
    return create_local_df(cluster_like, rows, "key string, rank string, value int")


def test_dedup_keep_first_orders_ascending_with_nulls_last(copies):
    assert sorted(column(dedup_keep_first(copies, ["key"], ["rank"]), "value")) == [
        3,
        4,
        5,
    ]


def test_exact_duplicates_are_numbered_sequentially(copies):
    duplicates_by_key = group_rows_by(
        collect_dicts(find_duplicate_rows(copies, ["key"], ["rank"])), "key"
    )
    assert {row["copy_no"]: row["value"] for row in duplicates_by_key["a"]} == {
        2: 2,
        3: 1,
    }
    assert sorted(row["copy_no"] for row in duplicates_by_key["hot"]) == list(
        range(2, 501)
    )
    assert "b" not in duplicates_by_key
