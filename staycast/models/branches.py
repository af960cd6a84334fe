"""The map and reduce sides of the final shuffle, which grows the remaining subtrees.

A *branch* is a page whose rows fit in one task, plus all of its descendant pages. Its nodes soon have so few rows per
block that their histograms would be larger than the rows themselves, and would be shuffled at every level. Instead, the
rows are shuffled once and the receiving task grows all remaining levels (``sweeps``). Both methods produce the same pages.

Like ``pages`` and ``histograms``, this module is pickled by value and shipped to the executors with its tasks.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from staycast.models import histograms, pages, sweeps
from staycast.models.histograms import KEY_SCHEMA, PAGE_KEY, Offer
from staycast.models.pages import Block, Frontier, TrainingConfig, take_unchecked

BRANCH_SCHEMA = f"{KEY_SCHEMA}, trees binary, seeds binary, node binary, weight binary, targets binary, codes binary"


def deal_block(
    batches: Iterator[pa.RecordBatch], growths: Mapping[str, TrainingConfig]
) -> Iterator[pa.RecordBatch]:
    """Yield a block's sampled rows for each branch. The input is the block followed by the pages grown so far."""
    records = pages.records(batches)
    if not (head := next(records, None)) or not (
        block := Block.of(head, config := growths[head["model"]])
    ):
        return
    for first_tree, path, frontier in pages.iter_pending_frontiers(
        block, records, config
    ):
        arrays = {
            "node": frontier.node,
            "weight": pages.get_frontier_weights(block, frontier, config),
            "targets": take_unchecked(block.targets, frontier.row),
            "codes": take_unchecked(block.codes, frontier.row, axis=1)
            .ravel()
            .view(f"i{block.codes.itemsize}"),
        }
        yield histograms.build_histogram_batch(
            (head["model"], first_tree, path), frontier, arrays
        )


def grow_branches(
    batches: Iterator[pa.RecordBatch], growths: Mapping[str, TrainingConfig]
) -> Iterator[pa.RecordBatch]:
    """Grow all pages of each branch from the blocks' rows, which must be sorted by branch."""
    for (model, first_tree, path), records in groupby(
        pages.records(batches), itemgetter(*PAGE_KEY)
    ):
        config, records = growths[model], list(records)
        node, weight, targets = (
            _concat_field(records, name)[0].astype(np.int64)
            for name in ("node", "weight", "targets")
        )
        codes = _concat_field(records, "codes", len(config.code_bits)).astype(
            pages.get_code_dtype(config)
        )
        frontier = Frontier(
            *histograms.get_batch_nodes(records[0]), np.arange(len(node)), node
        )
        if rows := sweeps.Rows.of(codes, weight, targets, config):
            branch_pages = sweeps.grow_subtrees(path, frontier, rows)
        else:
            branch_pages = grow_by_histograms(
                path, frontier, codes, weight, targets, config
            )
        yield histograms.pages_to_batch(model, first_tree, list(branch_pages))


def grow_by_histograms(
    path: str,
    frontier: Frontier,
    codes: np.ndarray,
    weight: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
) -> Iterator[dict]:
    """Yield the same pages as ``sweeps.grow_subtrees``. Slower, but supports any cardinality and label magnitude."""
    pending = [(path, frontier)]
    while pending:
        path, frontier = pending.pop()
        subset = Offer.of(frontier.seeds, config)
        sums = histograms.build_frontier_histograms(
            frontier,
            codes,
            weight.take(frontier.row),
            targets.take(frontier.row),
            subset,
            config,
        )
        yield (
            page := histograms.split_page(
                sums, frontier.trees, subset, path, config, task_rows=len(weight)
            )
        )
        children = pages.iter_child_frontiers(
            frontier, page, pages.sides_taken(frontier, page, codes, config)
        )
        pending += [(path, child) for path, _, child in children]


def _concat_field(records: list[dict], name: str, per_row: int = 1) -> np.ndarray:
    return np.concatenate(
        [
            histograms.decompress_integers(record[name]).reshape(per_row, -1)
            for record in records
        ],
        axis=1,
    )
