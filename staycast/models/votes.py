"""Prediction for one block of rows: stream the trees and accumulate their votes in place.

Trees are serialized as *chains*: sequences of pages in which each page is the only child of the previous one. A task
batches consecutive chains into a *run*, usually a whole tree, and traverses it without regrouping its rows.

Like ``pages`` and ``histograms``, this module is shipped to the executors with its tasks.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, groupby, pairwise, tee
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staycast.models import histograms, pages
from staycast.models.histograms import KEY_SCHEMA, PAGE_KEY
from staycast.models.pages import Block, TrainingConfig, take_unchecked

VOTE_SCHEMA = "model string, id string, pruning long, trees long, total long, oob_trees long, oob_total long"

# Page columns needed for prediction. Arrays are sent compressed and decompressed one chain at a time.
_ARRAY_COLUMNS = ("cuts", "grows", "rows", "values", "side_values")
VOTING_COLUMNS = (*PAGE_KEY, "first_share", *_ARRAY_COLUMNS)
CHAIN_SCHEMA = f"{KEY_SCHEMA}, first_share long, sizes array<long>, {', '.join(f'{name} binary' for name in _ARRAY_COLUMNS)}"

# Rows traverse a run of about _RUN_NODES nodes in batches that fit in the CPU cache. Rows that have reached a
# leaf are filtered out only every few levels.
_RUN_NODES = 200_000
_ROWS_AT_ONCE = 16_000
_LEVELS_PER_PASS = 4

# The ``max_depth`` and ``min_split`` of a pruning.
PruningLimits = tuple[int, int]


class Pruning(NamedTuple):
    """A subset of a trained forest: its first ``trees`` trees, truncated by stricter stopping criteria."""

    trees: int
    max_depth: int
    min_split: int


class _TraversalState(NamedTuple):
    """Traversal state for each ``row`` and tree: the output index of its vote (``place``) and its current ``node``."""

    row: np.ndarray
    place: np.ndarray
    node: np.ndarray


def pack_pages(
    batches: Iterator[pa.RecordBatch], prunings: Sequence[Pruning]
) -> Iterator[pa.RecordBatch]:
    """Pack pages into compressed chains for replication to the blocks, dropping values that no pruning uses as a leaf.

    A chain has the key of its first page, the ``first_share`` of its last page, and the ``sizes`` of all its pages.
    """
    min_depth = min(pruning.max_depth for pruning in prunings)
    max_min_split = max(pruning.min_split for pruning in prunings)
    for chain in _iter_page_chains(pages.records(batches)):
        arrays = {
            name: np.concatenate([page[name] for page in chain])
            for name in _ARRAY_COLUMNS
        }
        path = chain[0]["path"]
        sizes = [len(page["cuts"]) for page in chain]
        if not max_min_split:
            unpruned = slice(2 * sum(sizes[: max(min_depth - len(path) - 1, 0)]))
            arrays["side_values"][unpruned] *= ~arrays["grows"][unpruned]
        arrays["rows"] = np.minimum(arrays["rows"], max(max_min_split, 1))
        arrays["values"] = arrays["values"][: 0 if path else sizes[0]]
        metadata = {name: chain[0][name] for name in PAGE_KEY} | {
            "first_share": chain[-1]["first_share"],
            "sizes": sizes,
        }
        compressed = {
            name: histograms.compress_integers(values)
            for name, values in arrays.items()
        }
        yield pa.RecordBatch.from_pylist([metadata | compressed])


def vote_block(
    batches: Iterator[pa.RecordBatch],
    prunings: Sequence[Pruning],
    growths: Mapping[str, TrainingConfig],
    task_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield overall and out-of-bag vote totals per row and pruning. Expects one block followed by all chains."""
    records = pages.records(batches)
    if not (block_record := next(records, None)) or not (
        block := Block.of(block_record, config := growths[block_record["model"]])
    ):
        return
    num_rows = len(block_record["ids"])
    limits = list(dict.fromkeys(pruning[1:] for pruning in prunings))
    sums = np.zeros((len(prunings), 4, num_rows), np.int64)

    # Only small trees share pages, so their pages can be buffered while the rows are processed in chunks.
    num_chunks = min(
        math.ceil(num_rows * config.trees_per_page / task_rows), config.trees_per_page
    )
    slices = [
        slice(num_rows * i // num_chunks, num_rows * (i + 1) // num_chunks)
        for i in range(num_chunks)
    ]
    chunks = [
        Block(*(np.ascontiguousarray(values[..., rows]) for values in block))
        for rows in slices
    ]
    for first_tree, chains in groupby(records, itemgetter("first_tree")):
        trees = np.arange(
            first_tree, min(first_tree + config.trees_per_page, config.trees)
        )
        for rows, chunk, chunk_chains in zip(
            slices, chunks, tee(chains, num_chunks), strict=True
        ):
            has_vote, values = _compute_votes(
                chunk, trees, chunk_chains, limits, config
            )
            is_oob = has_vote & ~pages.is_in_bag(
                chunk.seeds, trees[:, None], config.sample_share
            )
            for pruning, pruning_sums in zip(prunings, sums, strict=True):
                if (num_trees := min(pruning.trees - first_tree, len(trees))) <= 0:
                    continue
                votes = values[limits.index(pruning[1:])]
                for total, increments in zip(
                    pruning_sums, (has_vote, votes, is_oob, votes * is_oob), strict=True
                ):
                    total[rows] += (
                        increments[:num_trees].sum(axis=0)
                        if num_trees > 1
                        else increments[0]
                    )

    for pruning_idx, pruning_sums in enumerate(sums):
        key = {
            "model": pa.repeat(block_record["model"], num_rows),
            "id": block_record["ids"],
            "pruning": np.full(num_rows, pruning_idx),
        }
        yield pa.record_batch(
            key
            | dict(
                zip(
                    ("trees", "total", "oob_trees", "oob_total"),
                    pruning_sums,
                    strict=True,
                )
            )
        )


def _iter_page_chains(tree_pages: Iterable[dict]) -> Iterator[list[dict]]:
    """Group pages into chains, starting a new one at the size limit or if a page is not the previous page's only child."""
    chain, next_key, num_nodes = [], None, 0
    for page in tree_pages:
        model, first_tree, path = key = itemgetter(*PAGE_KEY)(page)
        if chain and (key != next_key or num_nodes >= _RUN_NODES):
            yield chain
            chain, num_nodes = [], 0
        chain.append(page)
        num_nodes += len(page["cuts"])
        next_key = (
            (model, first_tree, f"{path}0")
            if page["first_share"] == np.count_nonzero(page["grows"])
            else None
        )
    if chain:
        yield chain


def _iter_chain_batches(chains: Iterable[dict]) -> Iterator[list[dict]]:
    """Decompress chains and batch them into runs."""
    run, num_nodes = [], 0
    for record in chains:
        run.append(
            chain := record
            | {
                name: histograms.decompress_integers(record[name]).astype(np.int64)
                for name in _ARRAY_COLUMNS
            }
        )
        if (num_nodes := num_nodes + len(chain["cuts"])) >= _RUN_NODES:
            yield run
            run, num_nodes = [], 0
    if run:
        yield run


def _compute_votes(
    block: Block,
    trees: np.ndarray,
    chains: Iterable[dict],
    limits: Sequence[PruningLimits],
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean column vector marking the trees that vote, and the votes with shape (limits, trees, rows)."""
    roots = pages.build_root_frontier(block, trees[0], config, drawn_only=False)
    pending = {"": _TraversalState(roots.row, np.arange(len(roots.row)), roots.node)}
    inherited_values = {}
    has_vote = np.zeros(len(trees), bool)
    votes = np.zeros((len(limits), len(roots.row)), np.int64)
    for run in _iter_chain_batches(chains):
        if not run[0]["path"]:
            has_vote, inherited_values[""] = (
                run[0]["rows"][: len(trees)] > 0,
                run[0]["values"],
            )
        branch_values = np.concatenate(
            [_compute_branch_values(chain, inherited_values, limits) for chain in run],
            axis=1,
        )
        offsets = list(
            accumulate((len(chain["grows"]) for chain in run[:-1]), initial=0)
        )
        transitions, exits = _build_transitions(run, offsets, config)
        depth = max(len(chain["path"]) + len(chain["sizes"]) for chain in run)

        for chain, offset in zip(run, offsets, strict=True):
            if not (state := pending.pop(chain["path"], None)):
                continue
            branches = pages.sides_taken(
                state, {"cuts": chain["cuts"][: chain["sizes"][0]]}, block.codes, config
            )
            branches = _traverse_branches(
                branches + np.intp(offset),
                state.row,
                transitions,
                depth - len(chain["path"]),
                block.codes,
            )
            for pruning_votes, pruning_values in zip(votes, branch_values, strict=True):
                pruning_votes[state.place] = take_unchecked(pruning_values, branches)
            for path in (path for path in exits if path.startswith(chain["path"])):
                active_idx, node = pages.locate_branches(
                    branches, exits[path], len(transitions)
                )
                pending[path] = _TraversalState(
                    take_unchecked(state.row, active_idx),
                    take_unchecked(state.place, active_idx),
                    node,
                )
    return has_vote[:, None], votes.reshape(len(limits), len(trees), len(block.seeds))


def _find_internal_branches(chain: dict) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the branches leading to nodes within the chain, and those leading to child pages, keyed by page path."""
    internal, outgoing = np.split(
        np.flatnonzero(chain["grows"] > 0), [len(chain["cuts"]) - chain["sizes"][0]]
    )
    path = chain["path"] + "0" * (len(chain["sizes"]) - 1)
    branches_per_page = np.split(outgoing, [chain["first_share"]])
    return internal, {
        f"{path}{digit}": branches
        for digit, branches in enumerate(branches_per_page)
        if branches.size
    }


def _compute_branch_values(
    chain: dict,
    inherited_values: dict[str, np.ndarray],
    limits: Sequence[PruningLimits],
) -> np.ndarray:
    """For each set of limits and each branch, return the value of the deepest unpruned node on the path to that branch.

    ``inherited_values`` holds these values for the first page of each pending chain, and is updated for the child chains.
    """
    (internal, exits), sizes = _find_internal_branches(chain), chain["sizes"]
    max_depth, min_split = np.array(limits).T[:, :, None]
    values = inherited_values.pop(chain["path"])
    branch_values = np.tile(chain["side_values"], (len(limits), 1))
    if min_split.any() or len(chain["path"]) + len(sizes) > max_depth.min():
        for depth, (start, end) in enumerate(
            pairwise(accumulate(sizes.tolist(), initial=0)), len(chain["path"])
        ):
            if start:
                values = take_unchecked(
                    branch_values, internal[start - sizes[0] : end - sizes[0]], axis=1
                )
            is_pruned = (depth >= max_depth) | (chain["rows"][start:end] < min_split)
            for side in (0, 1):
                np.copyto(
                    branch_values[:, 2 * start + side : 2 * end : 2],
                    values,
                    where=is_pruned,
                )
    inherited_values |= {
        path: take_unchecked(branch_values, branches, axis=1)
        for path, branches in exits.items()
    }
    return branch_values


def _build_transitions(
    run: list[dict], offsets: list[int], config: TrainingConfig
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the run's branch transition table, and the branches leading to pages outside the run, keyed by page path.

    A branch leading to a node in the run stores that node's split and left branch. Every other branch stores a split
    that no row satisfies, and points to itself.
    """
    parent_branches, exits = [], {}
    for chain, offset in zip(run, offsets, strict=True):
        internal, chain_exits = _find_internal_branches(chain)
        # Nodes with no parent branch in this run are written to a dummy entry at the end of the table.
        parent_branches += [
            exits.pop(chain["path"], np.full(chain["sizes"][0], -1)),
            internal + offset,
        ]
        exits |= {path: branches + offset for path, branches in chain_exits.items()}
    parent_branches = np.concatenate(parent_branches)
    splits = np.concatenate([chain["cuts"] for chain in run])

    code_dtype = pages.get_code_dtype(config)
    entry_dtype = np.min_scalar_type(len(config.code_bits))
    dtype = np.dtype(
        [
            ("left", np.int32),
            ("entry", entry_dtype),
            ("lowest", code_dtype),
            ("span", code_dtype),
        ],
        align=True,
    )
    transitions = np.zeros(2 * len(splits) + 1, dtype)
    transitions["left"], transitions["lowest"] = np.arange(len(transitions)), 1
    for name, values in zip(
        dtype.names,
        (np.arange(len(splits)) * 2, *pages.get_split_code_ranges(splits, config)),
        strict=True,
    ):
        transitions[name][parent_branches] = values
    return transitions, exits


def _traverse_branches(
    sides: np.ndarray,
    rows: np.ndarray,
    transitions: np.ndarray,
    num_levels: int,
    codes: np.ndarray,
) -> np.ndarray:
    """Advance each row's branch in ``sides`` in place until it reaches a leaf or exits the run."""
    for start in range(0, len(sides), _ROWS_AT_ONCE):
        positions = np.arange(start, min(start + _ROWS_AT_ONCE, len(sides)))
        branch = sides[start : start + _ROWS_AT_ONCE]
        row = rows[start : start + _ROWS_AT_ONCE]
        for level in range(1, num_levels):
            transition = take_unchecked(transitions, branch)
            code_idx = transition["entry"].astype(np.intp)
            code_idx *= codes.shape[1]
            code_idx += row
            branch = transition["left"].astype(np.intp)
            branch += (
                take_unchecked(codes, code_idx) - transition["lowest"]
                <= transition["span"]
            )
            if level % _LEVELS_PER_PASS == 0 and np.count_nonzero(
                is_active := code_idx != row
            ) < 0.75 * len(positions):
                sides[positions], active_idx = branch, np.flatnonzero(is_active)
                positions = take_unchecked(positions, active_idx)
                branch = take_unchecked(branch, active_idx)
                row = take_unchecked(row, active_idx)
        sides[positions] = branch
    return sides
