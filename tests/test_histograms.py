"""Tests for per-block histogram aggregation at the upper tree levels, using synthetic rows."""

import numpy as np
import pytest

from staycast.models import histograms, pages
from tests.blocks import make_sampled_branch, make_synthetic_block


def capture_root_histograms(monkeypatch, block, growth) -> list[np.ndarray]:
    """Return the decompressed cell indices, counts and totals of the block's root histograms."""
    monkeypatch.setattr(pages, "records", iter)
    monkeypatch.setattr(pages.Block, "of", lambda *_: block)
    (batch,) = histograms.sum_block([{"model": "m"}], 0, {"m": growth}, branch_rows=0)
    cell_deltas, *sums = (
        histograms.decompress_integers(batch[name][0].as_py())
        for name in histograms.Histogram._fields
    )
    return [cell_deltas.cumsum(), *sums]


@pytest.mark.parametrize(
    "layout",
    [{}, {"offered": 3}, {"indicators": (900,)}, {"indicators": (), "bins": ()}],
)
@pytest.mark.parametrize("factor", [1, 10**9])
def test_block_emits_exact_histograms_for_every_entry(monkeypatch, layout, factor):
    block, growth = make_synthetic_block(6_000, **layout)
    block = block._replace(targets=block.targets * factor + 1)
    frontier, codes, weights, targets, _ = make_sampled_branch(block, growth)
    entry_histograms = histograms.build_frontier_histograms(
        frontier,
        codes,
        weights,
        targets,
        histograms.Offer.of(frontier.seeds, growth),
        growth,
    )
    offsets = histograms._get_entry_offsets(len(frontier.seeds), growth)[:-1]
    expected = [
        (cells + offset, *sums)
        for (cells, *sums), offset in zip(entry_histograms, offsets, strict=True)
    ]
    np.testing.assert_array_equal(
        capture_root_histograms(monkeypatch, block, growth),
        np.concatenate(expected, axis=1),
    )


def test_low_cardinality_entries_are_bundled():
    block, _ = make_synthetic_block(20_000, indicators=(4,) * 8, bins=(256, 2))
    bundles = histograms.Bundle.all_of(block)
    assert sorted(entry for bundle in bundles for entry in bundle.widths) == list(
        range(1, 11)
    )
    assert len(bundles) == 3


def test_skips_tree_traversal_when_no_large_pages_remain(monkeypatch):
    block, growth = make_synthetic_block(1_000)
    frontier, codes, weights, targets, _ = make_sampled_branch(block, growth)
    feature_subset = histograms.Offer.of(frontier.seeds, growth)
    entry_histograms = histograms.build_frontier_histograms(
        frontier, codes, weights, targets, feature_subset, growth
    )
    root_page = histograms.split_page(
        entry_histograms, frontier.trees, feature_subset, "", growth, task_rows=100
    ) | {"first_tree": 0}

    monkeypatch.setattr(pages, "records", iter)
    monkeypatch.setattr(pages.Block, "of", lambda *_: block)
    monkeypatch.delattr(pages, "sides_taken")
    assert not list(
        histograms.sum_block(
            [{"model": "m"}, root_page], 1, {"m": growth}, branch_rows=2_000
        )
    )
