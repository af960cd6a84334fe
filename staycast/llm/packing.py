"""Best-fit packing of token chunks into training sequences, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are sequences containing the same lengths. Best-fit decreasing can
therefore run on counts, in time and space that depend on the sequence length but not the corpus size (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). Each chunk is then assigned to a planned slot by its
rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    struct,
)

from staycast.llm.hot_groups import unique_column_name, with_exclusive_cumsum
from staycast.sources.scratch import stage
from staycast.sources.small import collect_bounded, create_local_df

MAX_TOKENS = 2048


class SlotRange(NamedTuple):
    """Slots for ``pieces`` chunks of the same length, starting at rank ``first_rank``.

    The chunks fill consecutive sequences from ``first_sequence``, ``each`` per sequence, starting at ``offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


class _SequenceRange(NamedTuple):
    """A range of ``sequences`` consecutive sequences from ``first``, each with ``free`` tokens of capacity left."""

    free: int
    first: int
    sequences: int


def plan_slots(
    histogram: Mapping[int, int], max_tokens: int = MAX_TOKENS
) -> list[SlotRange]:
    """Compute best-fit decreasing slot assignments from a histogram of chunk lengths.

    Each length splits at most one sequence range into three, so there are at most twice as many ranges as
    lengths. Empty sequences form one additional range, which has the most free capacity.
    """
    if not all(length and 0 < length <= max_tokens for length in histogram):
        raise ValueError(f"pieces must have from 1 to {max_tokens} tokens")
    ranges = [_SequenceRange(max_tokens, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_tokens, first_seq, num_seqs = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_seq = min(free_tokens // length, count - num_placed)
            used_seqs = min(num_seqs, (count - num_placed) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    num_placed,
                    used_seqs * per_seq,
                    first_seq,
                    per_seq,
                    max_tokens - free_tokens,
                )
            )
            num_placed += used_seqs * per_seq
            insort(
                ranges,
                _SequenceRange(free_tokens - per_seq * length, first_seq, used_seqs),
            )
            if used_seqs < num_seqs:
                insort(
                    ranges,
                    _SequenceRange(
                        free_tokens, first_seq + used_seqs, num_seqs - used_seqs
                    ),
                )
    return plan


def pack_chunks(
    chunks: DataFrame,
    max_tokens: int = MAX_TOKENS,
    key_cols: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``max_tokens``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. ``key_cols`` determines slot assignment among
    chunks of the same length; duplicate chunks each get their own slot. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others are preserved. Empty input produces no sequences.
    """
    chunks = stage(chunks)
    histogram = dict(
        collect_bounded(chunks.groupBy("length").count(), max_tokens, "lengths")
    )
    rank_col = unique_column_name(chunks, "rank")
    slots_col = unique_column_name(chunks, "slots")
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan_df = create_local_df(
        chunks.sparkSession, plan_slots(histogram, max_tokens), schema
    )

    slot_index = f"({rank_col} - {slots_col}.first_rank)"
    join_condition = expr(
        f"length = {slots_col}.length AND {slot_index} BETWEEN 0 AND {slots_col}.pieces - 1"
    )
    position_cols = {
        "sequence_id": expr(
            f"{slots_col}.first_sequence + {slot_index} DIV {slots_col}.each"
        ),
        "offset": expr(
            f"{slots_col}.offset + {slot_index} % {slots_col}.each * length"
        ),
    }
    return (
        with_exclusive_cumsum(
            chunks, rank_col, lit(1), "length", list(map(col, key_cols))
        )
        .join(broadcast(plan_df.select(struct("*").alias(slots_col))), join_condition)
        .withColumns(position_cols)
        .drop(rank_col, slots_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated token ``ids``, plus chunk ``doc_ids`` and ``offsets`` for masking."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
