"""Tests for computing per-tree votes from trained trees on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from staycast.models import branches, histograms, pages, votes
from staycast.models.votes import Pruning
from tests.blocks import make_sampled_branch, make_synthetic_block

PRUNINGS = [Pruning(2, 60, 0), Pruning(2, 6, 0), Pruning(2, 60, 25)]


def compute_votes(block, tree_params) -> np.ndarray:
    """Train trees and return their votes, indexed by pruning config, tree and row."""
    page_batch = histograms.pages_to_batch(
        "m",
        0,
        list(branches.grow_by_histograms("", *make_sampled_branch(block, tree_params))),
    )
    packed_pages = pages.records(votes.pack_pages(iter([page_batch]), PRUNINGS))
    has_vote, values = votes._compute_votes(
        block,
        np.arange(2),
        packed_pages,
        [pruning[1:] for pruning in PRUNINGS],
        tree_params,
    )
    assert has_vote.all()
    return values


def reference_votes(block, tree_params) -> np.ndarray:
    frontier, values = pages.build_root_frontier(
        block, 0, tree_params, drawn_only=False
    ), np.zeros((2, len(block.seeds)), np.int64)
    for page in branches.grow_by_histograms(
        "", *make_sampled_branch(block, tree_params)
    ):
        sides = pages.sides_taken(frontier, page, block.codes, tree_params)
        values[frontier.trees[frontier.node], frontier.row] = page["side_values"][sides]
        frontier = next(
            (
                child
                for _, _, child in pages.iter_child_frontiers(frontier, page, sides)
            ),
            None,
        )
    return values


@pytest.mark.parametrize("run_nodes", [1, 200, 100_000])
def test_votes_are_independent_of_nodes_per_run(monkeypatch, run_nodes):
    monkeypatch.setattr(votes, "_RUN_NODES", run_nodes)
    monkeypatch.setattr(votes, "_ROWS_AT_ONCE", 700)
    block, tree_params = make_synthetic_block(1_500)
    expected = [
        reference_votes(block, tree_params._replace(**pruning._asdict()))
        for pruning in PRUNINGS
    ]
    np.testing.assert_array_equal(compute_votes(block, tree_params), expected)


def test_rows_are_not_regrouped_on_every_page(monkeypatch):
    frontiers = []
    original_sides_taken = pages.sides_taken
    block, tree_params = make_synthetic_block(1_500)
    tree_pages = list(
        branches.grow_by_histograms("", *make_sampled_branch(block, tree_params))
    )
    monkeypatch.setattr(branches, "grow_by_histograms", lambda *_: tree_pages)
    monkeypatch.setattr(
        pages,
        "sides_taken",
        lambda *args: frontiers.append(args[0]) or original_sides_taken(*args),
    )
    compute_votes(block, tree_params)
    assert len(tree_pages) > 10
    assert len(frontiers) == 1


def build_forked_pages(block, tree_params) -> pa.RecordBatch:
    """Return tree pages in depth-first order, forking wherever more than 200 rows reach the next level."""
    frontier, codes, weights, targets, _ = make_sampled_branch(block, tree_params)
    stack, pages_by_path = [("", frontier)], {}
    while stack:
        path, frontier = stack.pop()
        candidates = histograms.Offer.of(frontier.seeds, tree_params)
        node_histograms = histograms.build_frontier_histograms(
            frontier,
            codes,
            weights[frontier.row],
            targets[frontier.row],
            candidates,
            tree_params,
        )
        pages_by_path[path] = page = histograms.split_page(
            node_histograms,
            frontier.trees,
            candidates,
            path,
            tree_params,
            task_rows=200,
        )
        children = pages.iter_child_frontiers(
            frontier, page, pages.sides_taken(frontier, page, codes, tree_params)
        )
        stack += [(path, child) for path, _, child in children]
    return histograms.pages_to_batch(
        "m", 0, [pages_by_path[path] for path in sorted(pages_by_path)]
    )


def compute_votes_from_batches(batches, block, tree_params) -> np.ndarray:
    packed_pages = pages.records(votes.pack_pages(iter(batches), PRUNINGS))
    return votes._compute_votes(
        block,
        np.arange(2),
        packed_pages,
        [pruning[1:] for pruning in PRUNINGS],
        tree_params,
    )[1]


@pytest.mark.parametrize("run_nodes", [1, 200, 100_000])
@pytest.mark.parametrize("batch_pages", [1, 7, 1_000])
def test_votes_are_independent_of_page_forks_and_batch_size(
    monkeypatch, run_nodes, batch_pages
):
    monkeypatch.setattr(votes, "_RUN_NODES", run_nodes)
    block, tree_params = make_synthetic_block(1_500)
    page_batch = build_forked_pages(block, tree_params)
    batches = [
        page_batch.slice(offset, batch_pages)
        for offset in range(0, len(page_batch), batch_pages)
    ]
    expected = [
        reference_votes(block, tree_params._replace(**pruning._asdict()))
        for pruning in PRUNINGS
    ]
    np.testing.assert_array_equal(
        compute_votes_from_batches(batches, block, tree_params), expected
    )


def test_rows_are_not_regrouped_where_pages_fork(monkeypatch):
    frontiers = []
    original_sides_taken = pages.sides_taken
    block, tree_params = make_synthetic_block(1_500)
    page_batch = build_forked_pages(block, tree_params)
    monkeypatch.setattr(
        pages,
        "sides_taken",
        lambda *args: frontiers.append(args[0]) or original_sides_taken(*args),
    )
    compute_votes_from_batches([page_batch], block, tree_params)
    assert sum(path.endswith("1") for path in page_batch["path"].to_pylist()) > 5
    assert len(frontiers) == 1
