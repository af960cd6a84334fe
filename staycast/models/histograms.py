"""Map and reduce sides of the histogram aggregation that finds the splits for one tree level.

Before the shuffle, each block aggregates its rows by node and code. After it, each page merges the partial histograms
and selects the best split per node. Labels are integers, so the sums are exact and results do not depend on how rows or
nodes are partitioned. Histograms are sparse and stored as compressed arrays rather than as one Spark row per code.

Like ``pages``, this module is shipped to the executors with its tasks and imports nothing else from the package.
"""

import math
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staycast.models import pages
from staycast.models.pages import (
    BIN_BITS,
    LABEL_SCALE,
    NO_SPLIT,
    VALUE_SCALE,
    Block,
    Frontier,
    TrainingConfig,
    take_unchecked,
)

PAGE_KEY = ("model", "first_tree", "path")

KEY_SCHEMA = "model string, first_tree long, path string"
PARTIAL_SCHEMA = f"{KEY_SCHEMA}, trees binary, seeds binary, cells binary, counts binary, total binary"
PAGE_SCHEMA = f"""{KEY_SCHEMA}, first_share long, trees array<int>, rows array<long>, values array<long>,
    cuts array<int>, gains array<double>, side_values array<long>, grows array<boolean>, rows_below array<long>"""

# The row count (high bits) and bootstrap weight (low bits) are packed into one 64-bit integer.
DRAW_BITS = 32
MAX_ROWS = 2 ** (DRAW_BITS - 1) - 1

# Minimum reduction in squared error required to split a node.
MIN_GAIN = np.finfo(float).tiny

# Merge a page's partial histograms once the number of newly buffered cells exceeds this.
_CELLS_PER_BATCH = 2_000_000

# Aggregate with a dense table up to this many possible cells per row; use sort-based aggregation beyond that.
_TABLE_CELLS_PER_ROW = 32

# Limits on a bundle's code combinations: an absolute cap, and a minimum number of block rows per combination.
_BUNDLE_CODES = 4096
_ROWS_PER_BUNDLE_CODE = 10

# Use bundled aggregation only when a page has at most this many possible cells per row.
_BUNDLED_CELLS_PER_ROW = 8

_PACKED_SHAPE = "<II"


class Histogram(NamedTuple):
    """Sparse histogram: per cell, the packed row count and weight (``counts``) and weighted label sum (``total``).

    A cell ID packs a node index and one entry's code into a single integer that sorts by node, then by code.
    """

    cells: np.ndarray
    counts: np.ndarray
    total: np.ndarray


class Offer(NamedTuple):
    """Per-node random permutation of the ``count`` features, of which the first ``size`` are split candidates.

    The permutation also breaks ties. It is affine, so a feature's rank can be computed without listing all features.
    """

    strides: np.ndarray
    starts: np.ndarray
    count: int
    size: int

    @classmethod
    def of(cls, seeds: np.ndarray, config: TrainingConfig) -> "Offer":
        count = max(len(config.entries) - 1, 1)
        dtype = np.min_scalar_type(-((count + 1) ** 2))
        strides = np.flatnonzero(np.gcd(np.arange(count), count) == 1).astype(dtype)
        return cls(
            strides[(seeds >> 32) % len(strides)],
            (seeds % count).astype(dtype),
            count,
            config.offered,
        )

    def at(self, node: np.ndarray) -> "Offer":
        """Return the permutations for the given nodes."""
        return self._replace(
            strides=self.strides.take(node), starts=self.starts.take(node)
        )

    def turns(self, feature: np.ndarray) -> np.ndarray:
        """Return the feature's rank in each permutation. Accepts a single feature or one per permutation."""
        positions = (
            feature.astype(self.strides.dtype, copy=False) * self.strides + self.starts
        )
        return positions - positions // self.count * self.count

    def allows(self, feature: np.ndarray) -> np.ndarray:
        return self.turns(feature) < self.size

    def features(self) -> np.ndarray:
        """Return each node's candidate features as a (rank, node) matrix."""
        strides, stride_idx = np.unique(self.strides, return_inverse=True)
        inverses = np.array(
            [pow(stride, -1, self.count) for stride in strides.tolist()], np.int64
        ).take(stride_idx)
        return (
            (np.arange(self.size)[:, None] - self.starts) * inverses - 1
        ) % self.count + 1


class Bundle(NamedTuple):
    """Entries aggregated in one pass, with their cardinalities (``widths``) and a combined code per row (``codes``)."""

    widths: dict[int, int]
    codes: np.ndarray

    @classmethod
    def all_of(cls, block: Block) -> list["Bundle"]:
        """Bundle all of the block's entries except entry 0, using first-fit decreasing bin packing."""
        max_codes = min(len(block.seeds) // _ROWS_PER_BUNDLE_CODE, _BUNDLE_CODES)
        groups = []
        widths = enumerate((int(codes.max()) + 1 for codes in block.codes[1:]), 1)
        for entry, width in sorted(widths, key=itemgetter(1), reverse=True):
            if eligible := [
                group
                for group in groups
                if math.prod(group.values()) * width <= max_codes
            ]:
                eligible[0][entry] = width
            else:
                groups.append({entry: width})
        return [cls.of(block, dict(reversed(widths.items()))) for widths in groups]

    @classmethod
    def of(cls, block: Block, widths: dict[int, int]) -> "Bundle":
        codes = np.zeros(len(block.seeds), np.int64)
        for entry, width in widths.items():
            codes = codes * width + block.codes[entry]
        return cls(widths, codes.astype(np.min_scalar_type(codes.max())))

    def sums(
        self, frontier: Frontier, amounts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each bundled entry, then entry 0, with ``amounts`` summed into a (node, code) matrix."""
        num_nodes = len(frontier.seeds)
        size = math.prod(self.widths.values())
        table = np.zeros(num_nodes * size, amounts.dtype)
        cells = take_unchecked(self.codes, frontier.row).astype(np.intp)
        if num_nodes > 1:
            cells += frontier.node * size
        np.add.at(table, cells, amounts)
        for entry, width in self.widths.items():
            table = table.reshape(num_nodes, width, -1)
            yield entry, table.sum(axis=2)
            table = table.sum(axis=1)
        yield 0, table


def sum_block(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    growths: Mapping[str, TrainingConfig],
    branch_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a block's partial histogram for each pending page at ``depth``.

    ``batches`` must hold the block followed by all pages from earlier levels. Below the root level, only pages with
    more than ``branch_rows`` rows are included.
    """
    records = pages.records(batches)
    if not (head := next(records, None)) or not (
        block := Block.of(head, config := growths[head["model"]])
    ):
        return
    if depth:
        frontiers = pages.iter_pending_frontiers(
            block, records, config, above=branch_rows
        )
    else:
        first_trees = range(0, config.trees, config.trees_per_page)
        frontiers = (
            (
                first,
                "",
                pages.build_root_frontier(block, first, config, drawn_only=True),
            )
            for first in first_trees
        )
    bundles = Bundle.all_of(block)
    for first_tree, path, frontier in frontiers:
        cells, counts, total = _build_page_histogram(block, bundles, frontier, config)
        arrays = {"cells": np.diff(cells, prepend=0), "counts": counts, "total": total}
        yield build_histogram_batch((head["model"], first_tree, path), frontier, arrays)


def split_pages(
    batches: Iterator[pa.RecordBatch],
    growths: Mapping[str, TrainingConfig],
    task_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Merge partial histograms and yield each page with its best splits. Input must be sorted by page key."""
    for (model, first_tree, path), partials in groupby(
        pages.records(batches), itemgetter(*PAGE_KEY)
    ):
        buffer = []
        unmerged_cells = 0
        config = growths[model]
        for partial in partials:
            deltas, *sums = (
                decompress_integers(partial[name]) for name in Histogram._fields
            )
            buffer.append(Histogram(np.cumsum(deltas, dtype=np.int64), *sums))
            if (unmerged_cells := unmerged_cells + len(deltas)) > _CELLS_PER_BATCH:
                buffer = [_merge_histograms(buffer)]
                unmerged_cells = 0
        trees, seeds = get_batch_nodes(partial)
        (cells, counts, total), starts = _merge_histograms(buffer), _get_entry_offsets(
            len(seeds), config
        )
        histograms = (
            Histogram(cells[low:high] - start, counts[low:high], total[low:high])
            for start, (low, high) in zip(
                starts[:-1], pairwise(np.searchsorted(cells, starts)), strict=True
            )
        )
        page = split_page(
            histograms, trees, Offer.of(seeds, config), path, config, task_rows
        )
        yield pages_to_batch(model, first_tree, [page])


def build_frontier_histograms(
    frontier: Frontier,
    codes: np.ndarray,
    weight: np.ndarray,
    targets: np.ndarray,
    subset: Offer,
    config: TrainingConfig,
) -> Iterator[Histogram]:
    """Yield one histogram per entry from the frontier's weights and labels. The first holds the node totals."""
    sums = weight + 2**DRAW_BITS, weight * targets
    get_base_cells = cache(lambda bits: frontier.node << bits)
    get_row_subsets = cache(lambda: subset.at(frontier.node))
    entries = zip(
        codes,
        config.code_bits,
        config.first_features,
        pages.get_shared_entry_mask(config),
        strict=True,
    )
    for entry_codes, bits, feature, is_shared in entries:
        num_cells = len(frontier.seeds) << bits
        if subset.size == subset.count or not feature:
            yield _summed(
                get_base_cells(bits) | entry_codes.take(frontier.row), sums, num_cells
            )
            continue
        if is_shared:
            code = entry_codes.take(frontier.row)
            selected = np.flatnonzero(
                get_row_subsets().allows(
                    code + (feature - 1).astype(subset.strides.dtype)
                )
            )
            code = code.take(selected)
        else:
            selected = np.flatnonzero(subset.allows(feature).take(frontier.node))
            code = entry_codes.take(frontier.row.take(selected))
        yield _summed(
            frontier.node.take(selected) << bits | code,
            [values.take(selected) for values in sums],
            num_cells,
        )


def split_page(
    histograms: Iterator[Histogram],
    trees: np.ndarray,
    subset: Offer,
    path: str,
    config: TrainingConfig,
    task_rows: int,
) -> dict:
    """Find each node's best split from the per-entry histograms and return the resulting page."""
    node_histogram = next(histograms)
    node_sums = np.zeros((2, len(trees)), np.int64)
    node_sums[:, node_histogram.cells] = node_histogram[1:]
    return build_page(
        node_sums,
        *_find_best_splits(histograms, node_sums, subset, len(path), config),
        trees,
        path,
        config,
        task_rows,
    )


def build_page(
    node_sums: np.ndarray,
    cuts: np.ndarray,
    gains: np.ndarray,
    right_sums: np.ndarray,
    trees: np.ndarray,
    path: str,
    config: TrainingConfig,
    task_rows: int,
) -> dict:
    """Build a page record from the node totals and the selected splits.

    If more than ``task_rows`` rows continue to the next level, the child nodes are divided between two pages.
    """
    child_sums = np.stack(
        [node_sums - right_sums, np.where(cuts == NO_SPLIT, node_sums, right_sums)],
        axis=2,
    ).reshape(2, -1)
    is_splittable = np.repeat(cuts != NO_SPLIT, 2) & can_split(
        child_sums[0], len(path) + 1, config
    )
    row_counts = child_sums[0, is_splittable] >> DRAW_BITS
    first_page_size = (
        (len(row_counts) + 1) // 2 if row_counts.sum() > task_rows else len(row_counts)
    )
    return {
        "path": path,
        "first_share": first_page_size,
        "trees": trees.astype(np.int32),
        "rows": node_sums[0] >> DRAW_BITS,
        "values": _compute_label_means(node_sums),
        "cuts": cuts,
        "gains": gains,
        "side_values": _compute_label_means(child_sums),
        "grows": is_splittable,
        "rows_below": np.array(
            [row_counts[:first_page_size].sum(), row_counts[first_page_size:].sum()]
        ),
    }


def select_best_splits(
    node: np.ndarray,
    gain: np.ndarray,
    cut: np.ndarray,
    best_gains: np.ndarray,
    subset: Offer,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes with a candidate matching ``best_gains`` and its index, breaking ties by feature rank."""
    tied = np.flatnonzero(gain == best_gains.take(node))
    sort_keys = (
        subset.at(node[tied]).turns(cut[tied] >> BIN_BITS).astype(np.int64) * len(node)
        + tied
    )
    min_keys = np.full(len(best_gains), sentinel := subset.count * len(node))
    np.minimum.at(min_keys, node[tied], sort_keys)
    split_nodes = np.flatnonzero(min_keys < sentinel)
    return split_nodes, min_keys[split_nodes] % len(node)


def pages_to_batch(
    model: str, first_tree: int, built_pages: list[dict]
) -> pa.RecordBatch:
    """Convert the pages of one group of trees to an Arrow batch with one row per page."""
    columns = {
        "model": [model] * len(built_pages),
        "first_tree": [first_tree] * len(built_pages),
    }
    for name in built_pages[0]:
        columns[name] = values = [page[name] for page in built_pages]
        if isinstance(values[0], np.ndarray):
            columns[name] = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, values)]), np.concatenate(values)
            )
    return pa.record_batch(columns)


def build_histogram_batch(
    key: tuple[str, int, str], frontier: Frontier, arrays: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Build a block's shuffle record for a page: the key plus the compressed tree IDs, node seeds and ``arrays``."""
    payload = {
        "trees": frontier.trees,
        "seeds": frontier.seeds.view(np.int64),
        **arrays,
    }
    key_columns = {name: [value] for name, value in zip(PAGE_KEY, key, strict=True)}
    return pa.record_batch(
        key_columns
        | {name: [compress_integers(values)] for name, values in payload.items()}
    )


def get_batch_nodes(record: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree ID and seed of each node in a shuffle record."""
    return decompress_integers(record["trees"]), decompress_integers(
        record["seeds"]
    ).astype(np.uint64)


def compress_integers(values: np.ndarray) -> bytes:
    """Downcast integers to the smallest signed dtype that fits, byte-shuffle them and compress with zstd."""
    width = np.min_scalar_type(
        min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    ).itemsize
    planes = values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T
    return struct.pack(_PACKED_SHAPE, *planes.shape) + pa.compress(
        np.concatenate(planes), "zstd", asbytes=True
    )


def decompress_integers(data: bytes) -> np.ndarray:
    """Decode the output of ``compress_integers``, keeping the downcast dtype."""
    width, count = struct.unpack_from(_PACKED_SHAPE, data)
    planes = np.frombuffer(
        pa.decompress(data[struct.calcsize(_PACKED_SHAPE) :], width * count, "zstd"),
        np.uint8,
    )
    return np.stack(planes.reshape(width, count), axis=1).view(f"<i{width}").ravel()


def _build_page_histogram(
    block: Block, bundles: list[Bundle], frontier: Frontier, config: TrainingConfig
) -> Histogram:
    """Build one histogram over all entries for the frontier, offsetting cell IDs so they are unique across entries."""
    weight = pages.get_frontier_weights(block, frontier, config)
    targets = take_unchecked(block.targets, frontier.row)
    subset = Offer.of(frontier.seeds, config)
    starts = _get_entry_offsets(len(frontier.seeds), config)
    if bundles and starts[-1] <= _BUNDLED_CELLS_PER_ROW * len(weight):
        # Compute both sums in one pass as the real and imaginary parts of a complex number, exact below 2**53.
        amounts = np.empty(len(weight), complex)
        weighted_targets = weight * targets
        amounts.real, amounts.imag = weight + 2**DRAW_BITS, weighted_targets
        if (
            max(
                int(weighted_targets.max()),
                -int(weighted_targets.min()),
                2 << DRAW_BITS,
            )
            * len(block.seeds)
            < 2**53
        ):
            return _aggregate_bundles(
                bundles, frontier, amounts, subset, starts, config
            )
    histograms = build_frontier_histograms(
        frontier, block.codes, weight, targets, subset, config
    )
    shifted = (
        hist._replace(cells=hist.cells + start)
        for hist, start in zip(histograms, starts[:-1], strict=True)
    )
    return Histogram(*map(np.concatenate, zip(*shifted, strict=True)))


def _aggregate_bundles(
    bundles: list[Bundle],
    frontier: Frontier,
    amounts: np.ndarray,
    subset: Offer,
    starts: np.ndarray,
    config: TrainingConfig,
) -> Histogram:
    is_candidate = subset.allows(np.arange(len(config.entries))[:, None]).T
    required_entries = set(config.entries[is_candidate.any(axis=0)].tolist())
    is_shared = pages.get_shared_entry_mask(config)
    table = np.zeros(starts[-1], complex)
    for bundle in bundles:
        for entry, sums in (
            bundle.sums(frontier, amounts)
            if required_entries & bundle.widths.keys()
            else ()
        ):
            feature = config.first_features[entry]
            width = sums.shape[1]
            if entry and subset.size < subset.count:
                sums = (
                    sums
                    * is_candidate[
                        :,
                        (
                            feature - 1 + np.arange(width)
                            if is_shared[entry]
                            else [feature]
                        ),
                    ]
                )
            table[starts[entry] : starts[entry + 1]].reshape(len(sums), -1)[
                :, :width
            ] = sums
    sums = take_unchecked(table, cells := np.flatnonzero(table.real > 0))
    return Histogram(cells, sums.real.astype(np.int64), sums.imag.astype(np.int64))


def _get_entry_offsets(nodes: int, config: TrainingConfig) -> np.ndarray:
    """Return each entry's starting cell offset in the combined histogram, followed by the final end offset."""
    return np.cumsum([0, *(nodes << bits for bits in config.code_bits)])


def _summed(
    cells: np.ndarray, amounts: Sequence[np.ndarray], possible: int
) -> Histogram:
    """Sum ``amounts`` by cell. ``possible`` is the number of possible cell IDs."""
    if possible <= len(cells):
        counts, total = (_scatter_add(cells, values, possible) for values in amounts)
        unique_cells = np.flatnonzero(counts > 0)
        return Histogram(
            unique_cells, counts.take(unique_cells), total.take(unique_cells)
        )
    if possible <= _TABLE_CELLS_PER_ROW * len(cells):
        is_present = np.zeros(possible, bool)
        ranks = np.empty(possible, np.min_scalar_type(len(cells)))
        is_present[cells] = True
        unique_cells = np.flatnonzero(is_present)
        ranks[unique_cells] = np.arange(len(unique_cells), dtype=ranks.dtype)
        rank = ranks.take(cells).astype(np.intp)
        return Histogram(
            unique_cells,
            *(_scatter_add(rank, values, len(unique_cells)) for values in amounts),
        )
    row_bits = len(cells).bit_length()
    # Sorting a packed (cell, row) key is several times faster than argsort.
    fits_int64 = possible.bit_length() + row_bits < 64
    order = (
        np.sort(cells << row_bits | np.arange(len(cells))) & 2**row_bits - 1
        if fits_int64
        else np.argsort(cells)
    )
    return _sum_sorted_cells(cells, amounts, order)


def _merge_histograms(histograms: list[Histogram]) -> Histogram:
    cells, *sums = map(np.concatenate, zip(*histograms, strict=True))
    return _sum_sorted_cells(cells, sums, np.argsort(cells, kind="stable"))


def _sum_sorted_cells(
    cells: np.ndarray, amounts: Sequence[np.ndarray], order: np.ndarray
) -> Histogram:
    cells = cells.take(order)
    ends = _find_run_ends(cells)
    return Histogram(
        cells.take(ends), *(_sum_runs(values.take(order), ends) for values in amounts)
    )


def _scatter_add(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, places, values)
    return sums


def _find_best_splits(
    histograms: Iterable[Histogram],
    node_sums: np.ndarray,
    subset: Offer,
    depth: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split, its reduction in squared error, and the right child's sums."""
    cuts = np.full(node_sums.shape[1], NO_SPLIT, np.int32)
    right_sums = np.zeros_like(node_sums)
    best_gains = np.where(can_split(node_sums[0], depth, config), MIN_GAIN, np.inf)
    if candidates := list(
        _iter_best_split_candidates(histograms, node_sums, best_gains, subset, config)
    ):
        node, gain, cut, *candidate_sums = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        split_nodes, best_idx = select_best_splits(node, gain, cut, best_gains, subset)
        cuts[split_nodes], right_sums[:, split_nodes] = cut[best_idx], [
            sums[best_idx] for sums in candidate_sums
        ]
    return cuts, np.where(cuts == NO_SPLIT, 0, best_gains), right_sums


def _iter_best_split_candidates(
    histograms: Iterable[Histogram],
    node_sums: np.ndarray,
    best_gains: np.ndarray,
    subset: Offer,
    config: TrainingConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each entry, yield the node, gain, cut and right child sums of the splits with their node's best gain so far.

    Updates ``best_gains`` in place.
    """
    node_weight = _extract_sample_weights(node_sums[0]).astype(float)
    node_total = node_sums[1].astype(float)
    entries = (
        config.code_bits[1:],
        config.first_features[1:],
        pages.get_shared_entry_mask(config)[1:],
    )
    for (cells, *right_sums), bits, feature, is_shared in zip(
        histograms, *entries, strict=True
    ):
        node, code_mask = cells >> bits, 2**bits - 1
        if is_shared:
            # An indicator split sends only that indicator's cell to the right child.
            selected = np.flatnonzero(cells & code_mask > 0)
            cells, node, *right_sums = (
                values.take(selected) for values in (cells, node, *right_sums)
            )
        else:
            # A numeric split just above a cell sends the node's higher cells to the right child.
            cumulative_sums = (
                node_sums * subset.allows(feature)
                if subset.size < subset.count
                else node_sums
            ).cumsum(axis=1)
            right_sums = [
                totals.take(node) - sums.cumsum()
                for totals, sums in zip(cumulative_sums, right_sums, strict=True)
            ]

        weight = node_weight.take(node)
        right_weight = _extract_sample_weights(right_sums[0]).astype(float)
        gain = (right_sums[1] * weight - node_total.take(node) * right_weight) ** 2
        divisor = np.maximum(right_weight * (weight - right_weight) * weight, 1)
        if config.min_leaf > 1:
            gain *= (
                np.minimum(right_sums[0], node_sums[0].take(node) - right_sums[0])
                >> DRAW_BITS
                >= config.min_leaf
            )
        # Division is slow, so first filter to splits that could be best. The tolerance covers rounding in the product.
        candidates = np.flatnonzero(
            gain * (1 + 1e-9) >= best_gains.take(node) * divisor
        )
        node, gain = node.take(candidates), gain.take(candidates) / divisor.take(
            candidates
        )
        np.maximum.at(best_gains, node, gain)
        best_idx = np.flatnonzero(gain == best_gains.take(node))
        candidates = candidates.take(best_idx)

        code = cells.take(candidates) & code_mask
        if is_shared:
            cut = (feature - 1 + code << BIN_BITS) + 1
        else:
            # Place the threshold midway between this bin and the node's next non-empty bin.
            cut = (feature << BIN_BITS) + (
                code + (cells.take(candidates + 1) & code_mask) + 1 >> 1
            )
        yield node.take(best_idx), gain.take(best_idx), cut, *(
            sums.take(candidates) for sums in right_sums
        )


def _extract_sample_weights(counts: np.ndarray) -> np.ndarray:
    return counts & 2**DRAW_BITS - 1


def can_split(counts: np.ndarray, depth: int, config: TrainingConfig) -> np.ndarray:
    return (counts >> DRAW_BITS >= max(config.min_split, 2 * config.min_leaf)) & (
        depth < config.max_depth
    )


def _compute_label_means(sums: np.ndarray) -> np.ndarray:
    return np.rint(
        sums[1]
        / np.maximum(_extract_sample_weights(sums[0]), 1)
        * (VALUE_SCALE // LABEL_SCALE)
    ).astype(np.int64)


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return the last index of each run of equal values."""
    return np.flatnonzero(np.append(values[1:] != values[:-1], values.size > 0))


def _sum_runs(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.cumsum(values, dtype=np.int64).take(ends), prepend=0)
