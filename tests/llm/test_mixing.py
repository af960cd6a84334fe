import math
from collections import Counter
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col, when

from staycast.llm import mixing
from staycast.llm.jobs import source_weight
from staycast.llm.mixing import MixPlan, mix_sources
from staycast.llm.splitting_tree import (
    allocate_shard_quotas,
    hypergeometric,
    permute_index,
)
from staycast.sources.small import create_local_df
from tests.llm.support import table
from tests.support import column, group_rows_by, get_physical_plan, collect_dicts

SCHEMA = "doc_id long, text string, source string"

# Word count of each document, by source. Sources are listed in code point order.
DOC_SIZES_BY_SOURCE = {
    "B": [7, 3],
    "a": [40] * 60 + [3_000],
    "c": [1, 90, 0, 200],
    "é": [0],
    "￿": [55] * 9,
    "😀": [70] * 20,
    None: [33] * 30,
}

# Each word in these synthetic documents encodes its document ID and position.
DOCUMENTS = [
    (
        doc_id,
        "\n ".join(f"{doc_id}\xa0{position}" for position in range(size)) or None,
        source,
    )
    for doc_id, (source, size) in enumerate(
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    )
]


def reference_targets() -> dict[str | None, float]:
    sizes = {
        source: sum(doc_sizes) for source, doc_sizes in DOC_SIZES_BY_SOURCE.items()
    }
    weights, capped = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(DOC_SIZES_BY_SOURCE)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(cramped) -> MixPlan:
    return mix_sources(
        table(cramped, DOCUMENTS, SCHEMA), source_weight(), block_words=16, shards=5
    )


def test_each_source_meets_its_target_word_count(mix):
    usage = {row.doc_id: row for row in mix.usage().collect()}
    assert len(usage) == len(DOCUMENTS)
    for source, target in reference_targets().items():
        rows = [
            usage[doc_id] for doc_id, _, doc_source in DOCUMENTS if doc_source == source
        ]
        assert [(row.size, row.source_size) for row in rows] == [
            (size, sum(DOC_SIZES_BY_SOURCE[source]))
            for size in DOC_SIZES_BY_SOURCE[source]
        ]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in rows
        )
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.5)


def test_documents_match_spans_and_words_repeat_only_after_a_full_epoch(mix, cramped):
    span_words = [
        (row.epoch, row.doc_id, row.first_word + i)
        for row in mix.spans().collect()
        for i in range(row.words)
    ]
    assert len(span_words) == len(set(span_words))
    documents_df = table(cramped, DOCUMENTS, SCHEMA)
    mixed_df = mix.documents(documents_df)
    assert mixed_df.columns == documents_df.columns
    word_counts = Counter(
        word for text in column(mixed_df, "text") for word in text.split("\n ") if word
    )
    assert word_counts == Counter(
        f"{doc_id}\xa0{position}" for _, doc_id, position in span_words
    )
    for source in DOC_SIZES_BY_SOURCE:
        repeats = [
            word_counts[word]
            for _, text, doc_source in DOCUMENTS
            if doc_source == source and text
            for word in text.split("\n ")
        ]
        assert max(repeats, default=0) - min(repeats, default=0) <= 1


def test_shards_are_balanced_and_shuffled(mix):
    shards = group_rows_by(collect_dicts(mix.blocks), "shard")
    assert sorted(shards) == list(range(5))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for blocks in shards.values():
        ranks = {block["position"]: block["source_rank"] for block in blocks}
        assert (
            sum(ranks[i] != ranks[i + 1] for i in range(len(blocks) - 1))
            > len(blocks) / 2
        )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, mix, monkeypatch
):
    original_stage, plans = mixing.stage, []
    monkeypatch.setattr(
        mixing,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or original_stage(df),
    )
    rerun = mix_sources(
        table(spark, DOCUMENTS[::-1], SCHEMA), source_weight(), block_words=16, shards=5
    )
    assert sorted(rerun.spans().collect()) == sorted(mix.spans().collect())
    assert plans and not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
        if operator in "".join(plans)
    ]


def test_duplicate_rows_and_ids_count_as_separate_documents(spark):
    rows = [(1, "a b", "kept")] * 40 + [
        (1, "c", "kept"),
        (None, "d e f", "kept"),
        (2, "g " * 84, "unweighted"),
    ]
    documents_df = table(spark, rows, SCHEMA)
    mix = mix_sources(documents_df, when(col("source") == "kept", 1), shards=2)
    usage = Counter((row.size, row.taken) for row in mix.usage().collect())
    assert usage == {(2, 4): 40, (1, 2): 1, (3, 6): 1, (84, 0): 1}
    assert Counter(column(mix.documents(documents_df), "text")) == {
        "a b": 80,
        "c": 2,
        "d e f": 2,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["empty", "without words"]
)
def test_input_without_words_has_zero_usage(spark, rows):
    usage_df = mix_sources(
        table(spark, rows, SCHEMA), source_weight(), shards=2
    ).usage()
    assert sorted(usage_df.collect()) == [(doc_id, 0, 0, 0, 0) for doc_id, *_ in rows]


@pytest.mark.parametrize(
    ("marked", "population", "sample"), [(5, 12, 6), (9, 10, 4), (400, 10**10, 10**9)]
)
def test_counts_are_hypergeometric(spark, marked, population, sample):
    count_expr = hypergeometric(f"{marked}L", f"{population}L", f"{sample}L", "id")
    counts = column(spark.range(4_000).selectExpr(f"{count_expr} AS n"), "n")
    p = marked / population
    variance = sample * p * (1 - p) * (population - sample) / (population - 1)
    assert fmean(counts) == pytest.approx(
        sample * p, abs=4 * math.sqrt(variance / 4_000)
    )
    assert pvariance(counts) == pytest.approx(variance, rel=0.1)


def test_shard_quotas_are_allocated_exactly_for_many_sources(spark):
    quotas = {rank: 3_000 if rank == 1_050 else rank % 4 + 1 for rank in range(1_100)}
    quotas_df = create_local_df(spark, quotas.items(), "source_rank long, draws long")
    ranges = collect_dicts(
        allocate_shard_quotas(quotas_df, sum(quotas.values()), 3, seed=1)
    )
    assert sorted(
        sum(row["draws"] for row in rows)
        for rows in group_rows_by(ranges, "shard").values()
    ) == [1915, 1916, 1916]
    for rank, rows in group_rows_by(ranges, "source_rank").items():
        assert sorted(
            row["first_draw"] + i for row in rows for i in range(row["draws"])
        ) == list(range(quotas[rank]))
    assert [
        row["draws"] for row in group_rows_by(ranges, "source_rank")[1_050]
    ] == pytest.approx([1_000] * 3, abs=80)


def test_permutation_is_bijective_with_few_fixed_points(spark):
    permuted = column(
        spark.range(101).selectExpr(f"{permute_index('id', '101', '7')} AS place"),
        "place",
    )
    assert sorted(permuted) == list(range(101))
    assert sum(new_index == index for index, new_index in enumerate(permuted)) < 6
