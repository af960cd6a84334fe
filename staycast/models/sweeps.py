"""Split finding for a subtree whose rows are all in local memory.

Produces exactly the same splits as ``histograms``, but exchanges no data, which allows several optimizations:

- A row's sample weight and weighted label are packed into one integer (``amounts``), so one addition sums both.
- Each node has a histogram with one bin per code. Only the smaller child is aggregated; the larger is derived by subtraction.
- Small nodes would have sparse histograms for high-cardinality numeric features, so their rows are sorted instead.
- With feature subsampling, each node evaluates only its sampled features.
- All splits get a float32 proxy gain. The exact gain is computed only for those within rounding error of the best.
- Rows are grouped by node and processed in batches that fit in the CPU cache.

Like ``pages`` and ``histograms``, this module is shipped to the executors with its tasks.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from staycast.models import histograms, pages
from staycast.models.histograms import DRAW_BITS, MIN_GAIN, Offer
from staycast.models.pages import (
    BIN_BITS,
    BINS,
    NO_SPLIT,
    Frontier,
    TrainingConfig,
    take_unchecked,
)

# Approximate number of codes or histogram bins processed per batch.
_PORTION = 120_000

# Indicators and low-cardinality numeric features use a histogram in every node, limited to _MAX_CELLS bins in total.
_LOW_CARDINALITY_BINS = 32
_MAX_CELLS = 400

# Maximum row count of a small node.
_RANK_BITS = 7
_SMALL_NODE_ROWS = 2**_RANK_BITS

# float32 represents integers of up to this many bits exactly.
_FLOAT32_PRECISION_BITS = 24

# Number of levels between compactions, which make each node's rows contiguous in memory.
_LEVELS_IN_PLACE = 4


class Rows(NamedTuple):
    """A subtree's packed ``amounts`` (weight in the lowest ``draw_bits``) and ``codes`` of shape (rows, columns).

    The columns are the reordered ``entries``: indicators up to ``shared``, low-cardinality numeric features up to
    ``narrow``, then the remaining numeric features. ``widths`` holds the number of codes in each column.
    """

    amounts: np.ndarray
    draw_bits: int
    codes: np.ndarray
    entries: np.ndarray
    widths: np.ndarray
    shared: int
    narrow: int
    growth: TrainingConfig

    @classmethod
    def of(
        cls,
        codes: np.ndarray,
        weight: np.ndarray,
        targets: np.ndarray,
        config: TrainingConfig,
    ) -> "Rows | None":
        """The rows, unless they have no features, too many categories, or sums too large to share a number."""
        widths = codes[1:].max(axis=1).astype(np.int64) + 1
        weight_bits = int(weight.sum()).bit_length()
        kinds = np.where(
            pages.get_shared_entry_mask(config)[1:],
            0,
            1 + (widths > _LOW_CARDINALITY_BINS),
        )
        is_too_large = (
            weight_bits > _FLOAT32_PRECISION_BITS
            or int(np.abs(targets).max()) << 2 * weight_bits >= 2**62
        )
        if not widths.size or widths[kinds < 2].sum() > _MAX_CELLS or is_too_large:
            return None
        order = np.argsort(kinds, kind="stable")
        # Pad the rows: gathering rows of 16 or 32 bytes is several times faster than other sizes.
        columns = np.zeros((len(weight), -(-len(order) // 16) * 16), codes.dtype)
        columns[:, : len(order)] = codes[order + 1].T
        amounts = (weight * targets << weight_bits) + weight
        return cls(
            amounts,
            weight_bits,
            columns,
            order + 1,
            widths[order],
            sum(kinds < 1),
            sum(kinds < 2),
            config,
        )

    def apart(self, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack summed amounts into weights and weighted label sums."""
        return amounts & 2**self.draw_bits - 1, amounts >> self.draw_bits

    def sums(self, nodes: "Nodes") -> np.ndarray:
        """Return the nodes' counts and label sums in the format used by ``histograms``."""
        weight, label_sum = self.apart(nodes.amounts)
        return np.array([(nodes.sizes << DRAW_BITS) + weight, label_sum])


class Nodes(NamedTuple):
    """Nodes with their page indices (``numbers``) and summed ``amounts``. Each node's rows are a slice of ``order``."""

    order: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, frontier: Frontier, rows: Rows) -> "Nodes":
        sizes = np.bincount(frontier.node)
        order = take_unchecked(
            frontier.row,
            np.argsort(
                frontier.node.astype(np.min_scalar_type(len(sizes))), kind="stable"
            ),
        )
        starts = sizes.cumsum() - sizes
        return cls(
            order,
            np.arange(len(sizes)),
            starts,
            sizes,
            np.add.reduceat(take_unchecked(rows.amounts, order), starts),
        )

    def at(self, places: np.ndarray | slice) -> "Nodes":
        return Nodes(
            self.order,
            self.numbers[places],
            self.starts[places],
            self.sizes[places],
            self.amounts[places],
        )

    def members(self) -> np.ndarray:
        """Return the nodes' row indices, concatenated in node order."""
        positions = (self.starts - self.sizes.cumsum() + self.sizes).repeat(self.sizes)
        positions += np.arange(len(positions))
        return take_unchecked(self.order, positions)


class Cuts(NamedTuple):
    """Candidate splits, each with its ``node``, its ``gain`` and the packed amount of its ``right`` child."""

    node: np.ndarray
    gain: np.ndarray
    right: np.ndarray
    cut: np.ndarray

    def named(self, nodes: Nodes, features: np.ndarray) -> "Cuts":
        """Convert local node positions and per-feature bin offsets to page-level node indices and split codes."""
        return Cuts(
            nodes.numbers.take(self.node),
            self.gain,
            self.right,
            (features << BIN_BITS) + self.cut,
        )


class Tables(NamedTuple):
    """Histograms (``cells``) of selected ``columns``, for the ``nodes`` of a page with more than ``above`` rows.

    Each bin holds one side of a split: the rows with an indicator set, or those at or below a numeric feature's code.
    """

    columns: slice
    above: int
    nodes: Nodes
    cells: np.ndarray

    @classmethod
    def of(cls, rows: Rows, nodes: Nodes, columns: slice, above: int) -> "Tables":
        nodes = nodes.at(np.flatnonzero(nodes.sizes > above))
        row = nodes.members()
        codes = take_unchecked(rows.codes, row, axis=0).T[columns]
        widths = rows.widths[columns]
        cells = _summed(rows, nodes, row, codes, widths)
        return cls(
            columns,
            above,
            nodes,
            _accumulate_histograms(
                cells, nodes, widths, max(rows.shared - columns.start, 0)
            ),
        )

    def below(self, rows: Rows, sides: Nodes) -> "Tables":
        """Build the next page's histograms by sibling subtraction. Its nodes are the children with an assigned index."""
        needs_histogram = (sides.numbers >= 0) & (sides.sizes > self.above)
        left = 2 * self.nodes.numbers
        larger = left + (sides.sizes[left + 1] > sides.sizes[left])
        larger = larger[parent_idx := np.flatnonzero(needs_histogram[larger])]
        smaller_cells = Tables.of(rows, sides.at(larger ^ 1), self.columns, 0).cells
        smaller_idx = np.flatnonzero(needs_histogram[larger ^ 1])
        cells = np.empty(
            (
                len(smaller_cells),
                len(parent_idx) + len(smaller_idx),
                smaller_cells.shape[2],
            ),
            np.int64,
        )
        for table, parent_table, smaller_table in zip(
            cells, self.cells, smaller_cells, strict=True
        ):
            parent_table.take(
                parent_idx, axis=0, out=table[: len(parent_idx)], mode="wrap"
            )
            table[: len(parent_idx)] -= smaller_table
            smaller_table.take(
                smaller_idx, axis=0, out=table[len(parent_idx) :], mode="wrap"
            )
        return self._replace(
            nodes=sides.at(np.concatenate([larger, larger[smaller_idx] ^ 1])),
            cells=cells,
        )

    def cuts(self, rows: Rows) -> Iterator[Cuts]:
        features = rows.growth.first_features[rows.entries[self.columns]]
        widths = rows.widths[self.columns]
        batch_size = _PORTION // self.cells.shape[2] + 1
        shared = max(rows.shared - self.columns.start, 0)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(self.nodes.sizes), batch_size)
        ):
            splits, column = _find_histogram_splits(
                rows,
                batch_nodes := self.nodes.at(batch),
                self.cells[:, batch],
                widths,
                shared,
            )
            yield splits.named(batch_nodes, features.take(column))


def grow_subtrees(path: str, frontier: Frontier, rows: Rows) -> Iterator[dict]:
    """Yield the page at ``path`` and all its descendants. Every frontier node must have enough rows to split."""
    config, nodes, trees, seeds = (
        rows.growth,
        Nodes.of(frontier, rows),
        frontier.trees,
        frontier.seeds,
    )
    uses_all_features = config.offered == len(config.entries) - 1
    groups = (
        [
            (slice(0, rows.narrow), 0),
            (slice(rows.narrow, len(rows.widths)), _SMALL_NODE_ROWS),
        ]
        if uses_all_features
        else []
    )
    tables = [
        Tables.of(rows, nodes, columns, row_threshold)
        for columns, row_threshold in groups
        if rows.widths[columns].size
    ]
    while len(trees):
        if len(path) % _LEVELS_IN_PLACE == 0:
            rows, nodes = _compact_rows(rows, nodes)
        feature_subset = Offer.of(seeds, config)
        candidates = [splits for table in tables for splits in table.cuts(rows)]
        candidates += (
            _iter_small_node_splits(rows, nodes)
            if uses_all_features
            else _iter_feature_subset_splits(rows, nodes, feature_subset)
        )
        best = _select_best_splits(candidates, feature_subset)
        children = _split_nodes(rows, nodes, best)
        node_sums = rows.sums(nodes)
        right_sums = rows.sums(children.at(slice(1, None, 2)))
        yield (
            page := histograms.build_page(
                node_sums,
                best.cut,
                best.gain,
                right_sums,
                trees,
                path,
                config,
                len(frontier.row),
            )
        )

        splittable = np.flatnonzero(page["grows"])
        children.numbers[splittable] = np.arange(len(splittable))
        tables = [table.below(rows, children) for table in tables if table.cells.size]
        path, nodes, trees, seeds = (
            f"{path}0",
            children.at(splittable),
            trees[splittable >> 1],
            pages.derive_child_seeds(seeds, splittable),
        )


def _compact_rows(rows: Rows, nodes: Nodes) -> tuple[Rows, Nodes]:
    """Keep only these nodes' rows, stored contiguously in node order."""
    row = nodes.members()
    compacted = rows._replace(
        amounts=take_unchecked(rows.amounts, row),
        codes=take_unchecked(rows.codes, row, axis=0),
    )
    return compacted, nodes._replace(
        order=np.arange(len(row)), starts=nodes.sizes.cumsum() - nodes.sizes
    )


def _select_best_splits(candidates: list[Cuts], feature_subset: Offer) -> Cuts:
    """Select the best candidate split for each node."""
    splits = Cuts(*map(np.concatenate, zip(*candidates, strict=True)))
    num_nodes = len(feature_subset.starts)
    best = Cuts(
        np.arange(num_nodes),
        np.zeros(num_nodes),
        np.zeros(num_nodes, np.int64),
        np.full(num_nodes, NO_SPLIT, np.int32),
    )
    np.maximum.at(best.gain, splits.node, splits.gain)
    node_idx, best_idx = histograms.select_best_splits(
        splits.node, splits.gain, splits.cut, best.gain, feature_subset
    )
    best.cut[node_idx], best.right[node_idx] = (
        splits.cut[best_idx],
        splits.right[best_idx],
    )
    return best


def _split_nodes(rows: Rows, nodes: Nodes, splits: Cuts) -> Nodes:
    """Return both children of each node, with no page index assigned yet. Children of unsplit nodes are empty."""
    entry, min_code, span = pages.get_split_code_ranges(splits.cut, rows.growth)
    sizes = nodes.sizes * (splits.cut != NO_SPLIT)
    row = nodes._replace(sizes=sizes).members()
    columns = np.argsort(rows.entries).take(entry - 1)
    code = take_unchecked(rows.codes, row * rows.codes.shape[1] + columns.repeat(sizes))
    is_right = code - min_code.repeat(sizes) <= span.repeat(sizes)
    left = np.flatnonzero(~is_right)
    right = np.flatnonzero(is_right)

    offsets = sizes.cumsum() - sizes
    right_offsets = right.searchsorted(offsets)
    right_sizes = right.searchsorted(offsets + sizes) - right_offsets
    starts, sizes = np.array(
        [
            [offsets - right_offsets, len(left) + right_offsets],
            [sizes - right_sizes, right_sizes],
        ]
    ).mT.reshape(2, -1)
    amounts = np.array([nodes.amounts - splits.right, splits.right]).T.ravel()
    return Nodes(
        take_unchecked(row, np.concatenate([left, right])),
        np.full(len(sizes), -1),
        starts,
        sizes,
        amounts,
    )


def _iter_small_node_splits(rows: Rows, nodes: Nodes) -> Iterator[Cuts]:
    """The small nodes' cuts of the numbers with many bins."""
    features = rows.growth.first_features[rows.entries[rows.narrow :]]
    small_nodes = nodes.at(np.flatnonzero(nodes.sizes <= _SMALL_NODE_ROWS))
    for batch_nodes in map(
        small_nodes.at,
        _batch_nodes(small_nodes.sizes * len(features)) if len(features) else (),
    ):
        row = batch_nodes.members()
        codes = np.ascontiguousarray(
            take_unchecked(rows.codes, row, axis=0).T[rows.narrow : len(rows.widths)]
        )
        splits, column = _find_sorted_splits(rows, batch_nodes, row, codes)
        yield splits.named(batch_nodes, features.take(column))


def _iter_feature_subset_splits(
    rows: Rows, nodes: Nodes, feature_subset: Offer
) -> Iterator[Cuts]:
    """Yield each node's candidate splits on its sampled features."""
    features = feature_subset.features()
    columns = np.argsort(rows.entries).take(rows.growth.entries - 1).take(features)
    for batch in _batch_nodes(nodes.sizes * feature_subset.size) if rows.shared else ():
        yield _find_indicator_splits(
            rows, nodes.at(batch), features[:, batch], columns[:, batch]
        )

    # Each node appears once per sampled numeric feature.
    for is_small in (False, True):
        pair_idx = np.flatnonzero(
            (columns >= rows.shared) & ((nodes.sizes <= _SMALL_NODE_ROWS) == is_small)
        )
        pair_nodes = nodes.at(pair_idx % len(nodes.sizes))
        for batch in _batch_nodes(pair_nodes.sizes):
            batch_nodes = pair_nodes.at(batch)
            row = batch_nodes.members()
            codes = take_unchecked(
                rows.codes,
                row * rows.codes.shape[1]
                + columns.take(pair_idx[batch]).repeat(batch_nodes.sizes),
            )[None]
            if is_small:
                splits, _ = _find_sorted_splits(rows, batch_nodes, row, codes)
            else:
                width = codes.max(axis=1).astype(np.int64) + 1
                tables = _accumulate_histograms(
                    _summed(rows, batch_nodes, row, codes, width),
                    batch_nodes,
                    width,
                    shared=0,
                )
                splits, _ = _find_histogram_splits(
                    rows, batch_nodes, tables, width, shared=0
                )
            yield splits.named(
                batch_nodes, features.take(pair_idx[batch].take(splits.node))
            )


def _find_indicator_splits(
    rows: Rows, nodes: Nodes, features: np.ndarray, columns: np.ndarray
) -> Cuts:
    """Find each node's best splits on the indicators in ``features``, which has shape (sampled features, nodes)."""
    config = rows.growth
    row = nodes.members()
    offsets = nodes.sizes.cumsum() - nodes.sizes
    indicator_codes = (
        features + (1 - config.first_features[rows.entries]).take(columns)
    ).astype(rows.codes.dtype)
    codes = take_unchecked(
        rows.codes, columns.repeat(nodes.sizes, axis=1) + row * rows.codes.shape[1]
    )
    is_set = codes == indicator_codes.repeat(nodes.sizes, axis=1)
    right = np.add.reduceat(
        is_set * take_unchecked(rows.amounts, row), offsets, axis=1
    ) * (columns < rows.shared)
    if config.min_leaf > 1:
        right_sizes = np.add.reduceat(
            is_set.astype(np.int32), offsets, axis=1, dtype=np.int32
        )
        right *= np.minimum(right_sizes, nodes.sizes - right_sizes) >= config.min_leaf
    gains = _gains(rows, right, nodes.amounts)
    tied_idx = np.flatnonzero(gains == gains.max(axis=0, initial=MIN_GAIN))
    splits = Cuts(
        tied_idx % len(offsets),
        gains.take(tied_idx),
        right.take(tied_idx),
        np.ones_like(tied_idx),
    )
    return splits.named(nodes, features.take(tied_idx))


def _summed(
    rows: Rows, nodes: Nodes, row: np.ndarray, codes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Build a (nodes, bins) histogram of packed amounts, plus one of row counts if ``min_leaf`` exceeds 1."""
    increments = [take_unchecked(rows.amounts, row), 1][
        : 1 + (rows.growth.min_leaf > 1)
    ]
    tables = np.zeros(
        (len(increments), len(nodes.sizes), num_bins := widths.sum()), np.int64
    )
    offsets = (np.arange(len(nodes.sizes)) * num_bins).repeat(nodes.sizes)
    bin_idx = np.empty(len(row), np.intp)
    for code, start in zip(codes, (widths.cumsum() - widths).tolist(), strict=True):
        np.add(offsets, code, out=bin_idx)
        for i, values in enumerate(increments):
            np.add.at(tables[i].reshape(-1)[start:], bin_idx, values)
    return tables


def _accumulate_histograms(
    tables: np.ndarray, nodes: Nodes, widths: np.ndarray, shared: int
) -> np.ndarray:
    """Convert per-code sums in place to the ``Tables`` bin format. The first ``shared`` columns are indicators."""
    starts = np.concatenate([[0], widths.cumsum()])
    for table, node_totals in zip(tables, (nodes.amounts, nodes.sizes), strict=False):
        table[:, starts[:shared]] = 0
        table[:, starts[shared + 1 : -1]] -= node_totals[:, None]
        table[:, starts[shared] :].cumsum(axis=1, out=table[:, starts[shared] :])
    return tables


def _find_histogram_splits(
    rows: Rows, nodes: Nodes, tables: np.ndarray, widths: np.ndarray, shared: int
) -> tuple[Cuts, np.ndarray]:
    """Return each node's best splits from its cumulative histograms, and the column of each split."""
    starts = np.concatenate([[0], widths.cumsum()])
    weight, mean = _compute_weights_and_means(rows, nodes)
    proxy_gains = _compute_proxy_gains(rows, tables[0], weight[:, None], mean[:, None])
    if (min_leaf := rows.growth.min_leaf) > 1:
        proxy_gains *= (
            is_valid := (tables[1] >= min_leaf)
            & (tables[1] <= nodes.sizes[:, None] - min_leaf)
        )
    max_proxy_gain = np.maximum.reduceat(
        proxy_gains.ravel(), np.arange(0, proxy_gains.size, starts[-1])
    )
    is_candidate = (
        proxy_gains >= _compute_proxy_gain_cutoff(max_proxy_gain, weight, mean)[:, None]
    )
    candidates = np.flatnonzero(
        is_candidate & is_valid if min_leaf > 1 else is_candidate
    )

    node, child_amounts = candidates // starts[-1], take_unchecked(
        tables[0], candidates
    )
    right = np.where(
        candidates - node * starts[-1] < starts[shared],
        child_amounts,
        take_unchecked(nodes.amounts, node) - child_amounts,
    )
    best_idx, gains = _select_max_gain(rows, nodes, node, right)

    # A numeric bin ties with the empty bins that follow it. Place the threshold in the middle of that gap.
    tied_idx, node, best_right = (
        take_unchecked(values, best_idx) for values in (candidates, node, right)
    )
    bin_idx = tied_idx - node * starts[-1]
    is_run_start = np.ones(len(tied_idx) + 1, bool)
    is_run_start[1:-1] = (
        (tied_idx[1:] - tied_idx[:-1] != 1)
        | (best_right[1:] != best_right[:-1])
        | (bin_idx[1:] <= starts[shared])
    )
    bounds = np.flatnonzero(is_run_start)
    run_starts = bounds[:-1]
    bin_idx = bin_idx.take(run_starts)
    column = np.arange(len(widths)).repeat(widths).take(bin_idx)
    code = bin_idx - starts.take(column)
    split_code = np.where(
        column < shared,
        (code - 1 << BIN_BITS) + 1,
        code + (bounds[1:] - run_starts + 1 >> 1),
    )
    return (
        Cuts(
            node.take(run_starts),
            gains.take(run_starts),
            best_right.take(run_starts),
            split_code,
        ),
        column,
    )


def _find_sorted_splits(
    rows: Rows, nodes: Nodes, row: np.ndarray, codes: np.ndarray
) -> tuple[Cuts, np.ndarray]:
    """Return small nodes' best splits between adjacent sorted codes, and the column of each split."""
    sizes, num_rows = nodes.sizes, len(row)
    offsets = sizes.cumsum() - sizes
    node = np.arange(len(sizes)).repeat(sizes)
    node_start = take_unchecked(offsets, node)
    rank = np.arange(num_rows) - node_start

    # The sort key packs (node, code, rank within node). Short windows sort fastest, and every node lies within one.
    padded = np.full(
        (len(codes), (num_rows // (2 * _SMALL_NODE_ROWS) * 2 + 3) * _SMALL_NODE_ROWS),
        2**32 - 1,
        np.uint32,
    )
    keys = np.left_shift(
        codes, _RANK_BITS, out=padded[:, :num_rows], dtype=np.uint32, order="C"
    )
    keys |= (node << BIN_BITS + _RANK_BITS | rank).astype(np.uint32)
    for shifted in (padded[:, :-_SMALL_NODE_ROWS], padded[:, _SMALL_NODE_ROWS:]):
        shifted.reshape(len(codes), -1, 2 * _SMALL_NODE_ROWS, copy=False).sort()

    right = take_unchecked(
        -take_unchecked(rows.amounts, row), node_start + (keys & _SMALL_NODE_ROWS - 1)
    )
    right[:, offsets] += nodes.amounts
    right = right.cumsum(axis=1, out=right)
    keys = keys >> _RANK_BITS
    is_valid = np.zeros(keys.shape, bool)
    np.not_equal(keys[:, 1:], keys[:, :-1], out=is_valid[:, :-1])
    if (min_leaf := rows.growth.min_leaf) > 1:
        is_valid &= (rank + 1 >= min_leaf) & (
            take_unchecked(sizes, node) - rank > min_leaf
        )

    weight, mean = _compute_weights_and_means(rows, nodes)
    proxy_gains = _compute_proxy_gains(
        rows, right, take_unchecked(weight, node), take_unchecked(mean, node)
    )
    proxy_gains *= is_valid
    max_proxy_gain = np.zeros(len(sizes), np.float32)
    np.maximum.at(max_proxy_gain, node, proxy_gains.max(axis=0))
    candidates = np.flatnonzero(
        is_valid
        & (
            proxy_gains
            >= take_unchecked(
                _compute_proxy_gain_cutoff(max_proxy_gain, weight, mean), node
            )
        )
    )
    best_idx, gains = _select_max_gain(
        rows,
        nodes,
        take_unchecked(keys, candidates).astype(np.intp) >> BIN_BITS,
        take_unchecked(right, candidates),
    )

    tied_idx = take_unchecked(candidates, best_idx)
    lower_key = take_unchecked(keys, tied_idx).astype(np.int64)
    upper_key = take_unchecked(keys, tied_idx + 1)
    split_code = (lower_key & BINS - 1) + (upper_key & BINS - 1) + 1 >> 1
    return (
        Cuts(lower_key >> BIN_BITS, gains, take_unchecked(right, tied_idx), split_code),
        tied_idx // num_rows,
    )


def _compute_weights_and_means(
    rows: Rows, nodes: Nodes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's total weight and packed amount per unit of weight, as float32."""
    weight = nodes.amounts & 2**rows.draw_bits - 1
    return weight.astype(np.float32), (nodes.amounts / weight).astype(np.float32)


def _compute_proxy_gains(
    rows: Rows, child_amounts: np.ndarray, weight: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """Approximate split gains, up to a per-node scale factor, from the packed amounts of either child."""
    child_weight = child_amounts.astype(np.int32)
    child_weight &= 2**rows.draw_bits - 1
    child_weight = child_weight.astype(np.float32)
    proxy_gains = child_amounts.astype(np.float32)
    proxy_gains -= (divisor := child_weight * mean)
    proxy_gains *= proxy_gains
    np.subtract(weight, child_weight, out=divisor)
    divisor *= child_weight
    # Clamp the divisor. Only an empty child gives a smaller one, which would amplify rounding error.
    proxy_gains /= np.maximum(divisor, weight - 1, out=divisor)
    return proxy_gains


def _compute_proxy_gain_cutoff(
    max_proxy_gain: np.ndarray, weight: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the proxy gain of each node's best splits.

    The rounding error in ``sqrt(proxy_gain)`` is below ``6 / 2**24 * (sqrt(proxy_gain) + abs(mean) * sqrt(weight))``.
    It can both raise the maximum and lower the true best split's value, so the margin uses a factor of 16 rather than 6.
    """
    sqrt_gain = np.sqrt(max_proxy_gain)
    return (
        np.maximum(
            sqrt_gain
            - 2.0 ** (4 - _FLOAT32_PRECISION_BITS)
            * (sqrt_gain + np.abs(mean) * np.sqrt(weight)),
            0,
        )
        ** 2
    )


def _select_max_gain(
    rows: Rows, nodes: Nodes, node: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact gains of each node's highest-gain splits, given their right-child amounts."""
    gains = _gains(rows, right, take_unchecked(nodes.amounts, node))
    max_gain = np.full(len(nodes.sizes), MIN_GAIN)
    np.maximum.at(max_gain, node, gains)
    best_idx = np.flatnonzero(gains == take_unchecked(max_gain, node))
    return best_idx, take_unchecked(gains, best_idx)


def _gains(rows: Rows, right: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Compute the reduction in squared error from the packed amounts of each node and its right child."""
    right_weight, gains, weight, label_sum = (
        values.astype(float) for values in (*rows.apart(right), *rows.apart(amounts))
    )
    gains *= weight
    gains -= (divisor := label_sum * right_weight)
    gains *= gains
    np.subtract(weight, right_weight, out=divisor)
    divisor *= right_weight
    divisor *= weight
    # Avoid division by zero. Nonzero integer divisors are unaffected, and a zero divisor implies a zero numerator.
    divisor += MIN_GAIN
    gains /= divisor
    return gains


def _batch_nodes(costs: np.ndarray) -> list[slice]:
    """Group consecutive nodes into batches of about ``_PORTION`` codes."""
    cumulative_costs = costs.cumsum()
    ends = (
        cumulative_costs.searchsorted(
            np.arange(_PORTION, cumulative_costs[-1] if len(costs) else 0, _PORTION)
        )
        + 1
    )
    return [
        slice(*bounds) for bounds in pairwise(sorted({0, *ends.tolist(), len(costs)}))
    ]
