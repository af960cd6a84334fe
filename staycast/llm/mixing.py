"""Mix sources according to target weights, using only DataFrame and SQL functions.

1. Convert the weights to a target word count per source, subject to a cap on repetition.
2. Concatenate each source's documents in shuffled order and split them into *blocks* with a fixed word count.
   Convert the source's target to an exact quota of *draws*, each of which samples one block.
3. Allocate the quotas to the output shards as disjoint ranges of draws, using a splitting tree.
4. Map each draw to an *epoch* (one pass over its source) and, through that epoch's permutation, to a block. This
   samples without replacement: no block repeats until all the others have been drawn.
5. Shuffle the blocks within each shard.

Planning operates on word counts. Text is shuffled only once, and only if ``MixPlan.documents`` is called.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
)

from staycast.functions.sql import exprs
from staycast.llm.hot_groups import (
    look_up,
    deduplicate_by_key,
    row_key,
    unique_column_name,
    with_exclusive_cumsum,
)
from staycast.llm.splitting_tree import allocate_shard_quotas, permute_index
from staycast.llm.texts import WHITESPACE_CHARS
from staycast.operators.skew import with_window_aggregates, sum_preceding
from staycast.settings import get_parallelism
from staycast.sources.scratch import stage

MAX_EPOCHS = 3
BLOCK_WORDS = 4096

# By default, a mix has at least MIN_SHARDS shards, and enough to keep each within SHARD_BLOCKS blocks.
MIN_SHARDS = 32
SHARD_BLOCKS = 2**16


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan, held as three materialized tables.

    ``sources`` has one row per ``source`` with its ``source_rank``, ``source_size``, ``weight`` and ``target``.
    ``layout`` has each input row's ``size`` and its ``start`` word offset within its source. ``blocks`` has, per
    ``shard`` and ``position``, the sampled source ``block``, its ``epoch``, and the number of ``words`` used from it.
    """

    sources: DataFrame
    layout: DataFrame
    blocks: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return the sampled spans, each covering ``words`` words of ``doc_id`` from ``first_word`` in an ``epoch``.

        Reading order is by ``shard``, then block ``position``, then ``offset`` within the block.
        """
        columns = (
            "shard",
            "position",
            "offset",
            "key.id AS doc_id",
            "epoch",
            "first_word",
            "words",
        )
        return self._overlaps().filter("words > 0").selectExpr(*columns)

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        usage_df = (
            self._overlaps()
            .groupBy(*self.layout.columns)
            .agg(F.sum("words").alias("taken"))
        )
        empty_docs = self.layout.filter("size = 0").withColumn("taken", col("size"))
        return usage_df.unionByName(empty_docs).selectExpr(
            "key.id AS doc_id", "size", "source_size", "target", "taken"
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return the plan's input rows with all of their columns, once per epoch that samples words from them.

        If an epoch samples only part of a document, ``text`` contains only the sampled words.
        """
        key_col, epochs_col, spans_col = (
            unique_column_name(documents, name) for name in ("key", "epochs", "parts")
        )
        spans_expr = "if(sum(words) < size, array_sort(collect_list(struct(first_word, words))), NULL) AS parts"
        epoch_spans = (
            self._overlaps()
            .filter("words > 0")
            .repartition("source_rank", "start")
            .groupBy("key", "source_rank", "start", "size", "epoch")
            .agg(expr(spans_expr))
            .groupBy(col("key").alias(key_col), "source_rank", "start")
            .agg(collect_list(struct(col("parts").alias(spans_col))).alias(epochs_col))
            .select(key_col, epochs_col)
        )
        deduped_df = deduplicate_by_key(
            documents.withColumn(key_col, _document_key()), key_col
        )
        exploded_df = deduped_df.join(stage(epoch_spans), key_col).select(
            "*", inline(epochs_col)
        )
        text = when(isnull(spans_col), col("text")).otherwise(
            _extract_word_spans(col("text"), col(spans_col))
        )
        return exploded_df.withColumn("text", text).drop(key_col, epochs_col, spans_col)

    def _overlaps(self) -> DataFrame:
        """Return one row per non-empty document, overlapping block and draw. Blocks with no draws are kept too."""
        width = self.block_words
        block_expr = f"explode(sequence(start DIV {width}, (start + size - 1) DIV {width})) AS block"
        return (
            self.layout.filter("size > 0")
            .selectExpr("*", block_expr)
            .join(
                self.blocks.withColumnRenamed("words", "drawn"),
                ["source_rank", "block"],
                "left",
            )
            .selectExpr(
                "*",
                f"greatest(start - block * {width}, 0) AS offset",
                f"greatest(block * {width} - start, 0) AS first_word",
            )
            .selectExpr(
                "*",
                "greatest(least(size - first_word, coalesce(drawn, 0) - offset), 0) AS words",
            )
        )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shards: int | None = None,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``documents`` (``doc_id``, ``text``, ``source``).

    ``weight`` is an expression over ``source`` (the name), ``source_size`` (the word count) and ``source_rank`` (the
    zero-based rank in code point order). Null counts as a source and ranks last. Targets are capped at ``max_epochs``
    times the source's word count, and the excess is redistributed to the other sources by weight. Each source
    contributes exactly its target, rounded to a whole word.

    Sources with a null or non-positive weight contribute nothing. Null and blank texts have no words and are never
    sampled. Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    The same rows and seed produce the same mix on any cluster.
    """
    size = coalesce(regexp_count("text", lit(f"[^{WHITESPACE_CHARS}]+")), lit(0)).cast(
        "long"
    )
    doc_sizes = stage(
        documents.select(
            _document_key().alias("key"),
            col("source").cast("string"),
            size.alias("size"),
        )
    )
    sources = _with_targets(_rank_sources(doc_sizes, weight), budget, max_epochs)

    join_key = expr("coalesce(md5(source), '') AS name")
    lookup_df = sources.select(join_key, "source_rank", "source_size", "target")
    joined_df = look_up(
        doc_sizes.select("key", "size", join_key), lookup_df, ["name"], spread_by="key"
    ).drop("name")
    layout = with_exclusive_cumsum(
        joined_df, "start", col("size"), "source_rank", [lit(seed), col("key")]
    )
    return MixPlan(
        sources,
        stage(layout),
        stage(_sample_blocks(sources, block_words, shards, seed)),
        block_words,
    )


def _document_key() -> Column:
    return row_key("doc_id", "source", "text")


def _rank_sources(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        *exprs("sum(size) AS source_size", "0 AS corpus")
    )
    ranked_df = with_window_aggregates(
        totals,
        ["corpus"],
        ["isnull(source)", "source"],
        {"source_rank": sum_preceding("1")},
        hot=[0],
    )
    clamped_weight = greatest(weight.cast("double"), lit(0.0))
    return stage(
        ranked_df.select(
            "source", "source_rank", "source_size", clamped_weight.alias("weight")
        )
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: scale up the weights until uncapped sources cover the capped ones' shortfall."""
    weight = col("weight")
    max_words = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale > max_words
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, max_words))
        scale = next_scale


def _sample_blocks(
    sources: DataFrame, width: int, shards: int | None, seed: int
) -> DataFrame:
    """Sample blocks to meet each source's target and assign them to shards.

    Only full blocks are permuted; a trailing partial block comes last in each epoch. A source's final draw is
    truncated to fit its quota.
    """
    last_epoch_draws = f"(quota % source_size + {width - 1}) DIV {width}"
    quotas = (
        sources.selectExpr(
            "source_rank", "source_size", "bigint(round(target)) AS quota"
        )
        .filter("quota > 0")
        .selectExpr(
            "*",
            f"source_size DIV {width} AS whole",
            f"(source_size + {width - 1}) DIV {width} AS per_epoch",
        )
        .selectExpr(
            "*", f"quota DIV source_size * per_epoch + {last_epoch_draws} AS draws"
        )
    )
    total_draws = quotas.agg(F.sum("draws")).first()[0] or 0
    shards = shards or max(MIN_SHARDS, math.ceil(total_draws / SHARD_BLOCKS))
    draw_ranges = stage(allocate_shard_quotas(quotas, total_draws, shards, seed))
    shuffle_window = f"PARTITION BY shard ORDER BY xxhash64({seed}, source_rank, draw), source_rank, draw"
    return (
        look_up(draw_ranges, quotas.drop("draws"), ["source_rank"], spread_by="shard")
        .repartition(get_parallelism(sources.sparkSession), "shard")
        .selectExpr(
            "*", "explode(sequence(first_draw, first_draw + draws - 1)) AS draw"
        )
        .selectExpr("*", "draw DIV per_epoch AS epoch", "draw % per_epoch AS turn")
        .selectExpr(
            "shard",
            f"row_number() OVER ({shuffle_window}) - 1 AS position",
            "source_rank",
            "epoch",
            f"if(turn < whole, {permute_index('turn', 'whole', f'{seed}, source_rank, epoch')}, turn) AS block",
            f"least({width}, least(source_size, quota - epoch * source_size) - turn * {width}) AS words",
        )
    )


def _extract_word_spans(text: Column, spans: Column) -> Column:
    """Extract and concatenate the given word spans, preserving each word's trailing whitespace."""

    def slice_spans(words: Column) -> Column:
        return flatten(
            transform(
                spans,
                lambda span: F.slice(words, span["first_word"] + 1, span["words"]),
            )
        )

    # Wrap the words in a single-element array so the text is split only once rather than once per span.
    wrapped_words = array(
        regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0)
    )
    return array_join(transform(wrapped_words, slice_spans)[0], "")
