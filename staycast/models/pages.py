"""Tree traversal for one block of rows, with the trees streamed page by page.

A *page* stores a subset of the nodes at one level of a group of trees, as arrays. Node ``i`` has the branches (*sides*)
``2 i`` and ``2 i + 1``. Branches flagged in ``grows`` become the next level's nodes, in order: the first
``first_share`` go to the child page whose ``path`` appends "0", the rest to the one that appends "1". Sorting pages by
path therefore gives depth-first order, so a task never needs to hold a whole tree in memory.

Feature values are binned into *slots*: 256 times the 1-based feature index, plus the bin index. Bin 0 is implicit and
maps to slot 0. Every row also has the slot ``EVERY_ROW``. A row goes right if it has a slot of the split feature at or
above the node's threshold (``cut``). Tasks convert slots to compact *codes*: the bin index for a numeric feature, or
the index of the active indicator for a categorical one.

This module is shipped to the executors with its tasks, so it imports nothing else from the package.
"""

import math
from collections.abc import Container, Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BIN_BITS = 8
BINS = 2**BIN_BITS
EVERY_ROW = 1
NO_SPLIT = 0

# Fixed-point scales: labels are summed in units of 1e-4 (their native precision); node values use units of 1e-6.
LABEL_SCALE = 10_000
VALUE_SCALE = 1_000_000

# The probability that a row's bootstrap count exceeds this is below 1e-10.
_MAX_BOOTSTRAP_COUNT = 12


class TrainingConfig(NamedTuple):
    """Forest hyperparameters and feature layout needed by a task.

    ``entries`` maps each feature index to the position of its slot within a row. For each entry, ``first_features``
    holds the index of its first feature and ``code_bits`` the bit width of its codes.
    """

    trees: int
    trees_per_page: int
    max_depth: int
    min_split: int
    min_leaf: int
    offered: int
    sample_share: float
    seed: int
    entries: np.ndarray
    first_features: np.ndarray
    code_bits: tuple[int, ...]


class Block(NamedTuple):
    """A block of rows: a seed and an integer label per row, and an (entry, row) matrix of codes."""

    seeds: np.ndarray
    targets: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, record: dict, growth: TrainingConfig) -> "Block | None":
        """Decode the block from a task's first record, or return None if the task was assigned no rows."""
        if not record["seeds"].size:
            return None
        seeds = record["seeds"].view(np.uint64)
        codes = np.zeros((len(growth.code_bits), len(seeds)), get_code_dtype(growth))
        for entry in range(1, len(codes)):
            codes[entry] = _slots_to_codes(record["slots"][entry :: len(codes)], growth)
        return cls(seeds, record["targets"], codes)


class Frontier(NamedTuple):
    """The tree ID and seed of each node in a page, plus parallel ``row`` and ``node`` arrays mapping rows to nodes."""

    trees: np.ndarray
    seeds: np.ndarray
    row: np.ndarray
    node: np.ndarray


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, with lists as NumPy arrays. Null lists become empty arrays."""
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_values, batch.columns), strict=True):
            yield dict(zip(names, values, strict=True))


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather values at indices known to be valid. Bounds checking would cost more than the lookup itself."""
    return values.take(places, axis, mode="wrap")


def draws(row_seeds: np.ndarray, trees: np.ndarray, share: float) -> np.ndarray:
    """Return each row's count in each tree's bootstrap sample, where ``share`` is the sampling fraction.

    Sampling with replacement gives approximately Poisson(share) counts. Deriving them from a hash needs no coordination
    between tasks and lets a row's out-of-bag trees be recomputed later.
    """
    hashes = splitmix64(row_seeds + trees.astype(np.uint64))
    thresholds = _get_bootstrap_thresholds(share)
    counts = np.zeros(hashes.shape, np.uint8)
    for threshold in thresholds[thresholds < hashes.max(initial=0)]:
        counts += (hashes > threshold).view(np.uint8)
    return counts.astype(np.int64)


def is_in_bag(row_seeds: np.ndarray, trees: np.ndarray, share: float) -> np.ndarray:
    """Return whether each row is in the tree's bootstrap sample, equivalent to ``draws(...) > 0``."""
    return (
        splitmix64(row_seeds + trees.astype(np.uint64))
        > _get_bootstrap_thresholds(share)[0]
    )


def get_frontier_weights(
    block: Block, front: Frontier, growth: TrainingConfig
) -> np.ndarray:
    """Return each frontier row's bootstrap count for the tree its node belongs to."""
    trees = (
        front.trees[:1]
        if growth.trees_per_page == 1
        else take_unchecked(front.trees, front.node)
    )
    return draws(take_unchecked(block.seeds, front.row), trees, growth.sample_share)


def build_root_frontier(
    block: Block, first_tree: int, growth: TrainingConfig, drawn_only: bool
) -> Frontier:
    """Assign all rows, or only in-bag rows if ``drawn_only`` is set, to the roots of a page's trees."""
    trees = np.arange(first_tree, min(first_tree + growth.trees_per_page, growth.trees))
    seeds = splitmix64(splitmix64(trees.astype(np.uint64) + 1) + growth.seed % 2**64)
    if not drawn_only:
        node, row = np.indices((len(trees), len(block.seeds))).reshape(2, -1)
        return Frontier(trees, seeds, row, node)
    rows = [
        np.flatnonzero(in_bag)
        for in_bag in is_in_bag(block.seeds, trees[:, None], growth.sample_share)
    ]
    return Frontier(
        trees,
        seeds,
        np.concatenate(rows),
        np.arange(len(trees)).repeat(list(map(len, rows))),
    )


def sides_taken(
    front: Frontier, page: dict, codes: np.ndarray, growth: TrainingConfig
) -> np.ndarray:
    """Return the index of the branch that each frontier row takes."""
    entry, min_code, span = get_split_code_ranges(page["cuts"], growth)
    if len(entry) == 1:
        return (take_unchecked(codes[entry[0]], front.row) - min_code <= span).view(
            np.int8
        )
    code = take_unchecked(
        codes, take_unchecked(entry * codes.shape[1], front.node) + front.row
    )
    return (front.node << 1) + (
        code - take_unchecked(min_code, front.node) <= take_unchecked(span, front.node)
    )


def get_split_code_ranges(
    cuts: np.ndarray, growth: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(entry, min_code, span)`` per split. Codes from ``min_code`` through ``min_code + span`` go right.

    Codes are unsigned, so subtracting ``min_code`` from a smaller code wraps around to a value above the span.
    """
    entry = take_unchecked(growth.entries, cuts >> BIN_BITS)
    min_code = _slots_to_codes(cuts, growth)
    dtype = get_code_dtype(growth)
    return (
        entry,
        min_code.astype(dtype),
        (BINS - 1 - min_code).astype(dtype)
        * take_unchecked(~get_shared_entry_mask(growth), entry),
    )


def get_code_dtype(growth: TrainingConfig) -> np.dtype:
    """Return the smallest unsigned dtype that fits the codes of every entry."""
    return np.min_scalar_type(2 ** max(growth.code_bits) - 1)


def get_shared_entry_mask(growth: TrainingConfig) -> np.ndarray:
    """Return a boolean mask of the entries shared by multiple indicators."""
    return (
        np.append(growth.first_features[1:], len(growth.entries))
        - growth.first_features
        > 1
    )


def iter_pending_frontiers(
    block: Block, built_pages: Iterable[dict], growth: TrainingConfig, above: int = 0
) -> Iterator[tuple[int, str, Frontier]]:
    """Yield the first tree, path and this block's frontier for each pending page with over ``above`` rows in total."""
    for first_tree, tree_pages in groupby(built_pages, itemgetter("first_tree")):
        pages_by_path = {page["path"]: page for page in tree_pages}
        sizes = {
            f"{path}{side}": page["rows_below"][side]
            for path, page in pages_by_path.items()
            for side in (0, 1)
        }
        target_paths = [
            path
            for path, row_count in sizes.items()
            if row_count > above and path not in pages_by_path
        ]
        path_prefixes = {
            path[:depth] for path in target_paths for depth in range(len(path) + 1)
        }
        stack = (
            [("", build_root_frontier(block, first_tree, growth, drawn_only=True))]
            if target_paths
            else []
        )
        while stack:
            path, front = stack.pop()
            if page := pages_by_path.get(path):
                children = iter_child_frontiers(
                    front,
                    page,
                    sides_taken(front, page, block.codes, growth),
                    path_prefixes,
                )
                stack += [
                    (path, child_frontier) for path, _, child_frontier in children
                ]
            else:
                yield first_tree, path, front


def iter_child_frontiers(
    front: Frontier, page: dict, sides: np.ndarray, paths: Container[str] | None = None
) -> Iterator[tuple[str, np.ndarray, Frontier]]:
    """Yield the path, parent branch indices and frontier of each child page that receives at least one row.

    If ``paths`` is given, only those pages are included.
    """
    splittable = np.flatnonzero(page["grows"])
    for suffix, branches in enumerate(
        [splittable[: page["first_share"]], splittable[page["first_share"] :]]
    ):
        path = f"{page['path']}{suffix}"
        if not branches.size or paths is not None and path not in paths:
            continue
        matches, node = locate_branches(sides, branches, len(page["grows"]))
        if matches.size:
            row = (
                front.row
                if matches.size == sides.size
                else take_unchecked(front.row, matches)
            )
            yield path, branches, Frontier(
                front.trees[branches >> 1],
                derive_child_seeds(front.seeds, branches),
                row,
                node,
            )


def locate_branches(
    sides: np.ndarray, branches: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``sides`` that match one of ``branches``, and each match's index in ``branches``.

    All values in ``sides`` must be less than ``count``.
    """
    if len(branches) == 1:
        return (matches := np.flatnonzero(sides == branches.item())), np.zeros(
            len(matches), np.intp
        )
    lookup = np.full(count, -1)
    lookup[branches] = np.arange(len(branches))
    matches = np.flatnonzero((branch_idx := take_unchecked(lookup, sides)) >= 0)
    return matches, (
        branch_idx
        if len(matches) == len(sides)
        else take_unchecked(branch_idx, matches)
    )


def derive_child_seeds(seeds: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Derive the child node's seed for each given branch from its parent's seed."""
    return splitmix64(seeds[sides >> 1] + (sides & 1).astype(np.uint64) + 1)


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which maps consecutive integers to pseudorandom 64-bit values."""
    buffer = bits >> 30
    bits = bits ^ buffer
    bits *= 0xBF58476D1CE4E5B9
    bits ^= np.right_shift(bits, 27, out=buffer)
    bits *= 0x94D049BB133111EB
    bits ^= np.right_shift(bits, 31, out=buffer)
    return bits


def _get_bootstrap_thresholds(share: float) -> np.ndarray:
    """Return the Poisson CDF as 64-bit hash thresholds. Each one exceeded adds 1 to a row's bootstrap count."""
    pmf = (
        math.exp(-share) * share**k / math.factorial(k)
        for k in range(_MAX_BOOTSTRAP_COUNT)
    )
    return np.array(
        [min(int(cdf * 2**64), 2**64 - 1) for cdf in accumulate(pmf)], np.uint64
    )


def _slots_to_codes(slots: np.ndarray, growth: TrainingConfig) -> np.ndarray:
    feature_offsets = (
        np.arange(len(growth.entries)) - growth.first_features[growth.entries]
    )
    return take_unchecked(feature_offsets, slots >> BIN_BITS) + (slots & BINS - 1)


def _values(column: pa.Array) -> Iterator:
    """Iterate over a column's values lazily to avoid copying the whole batch."""
    if not pa.types.is_list(column.type):
        return (value.as_py() for value in column)
    flat = column.values
    bounds = pairwise(column.offsets.to_numpy().tolist())
    return (
        flat.slice(start, end - start).to_numpy(zero_copy_only=False)
        for start, end in bounds
    )
