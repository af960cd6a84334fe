"""Tests for growing a tree branch to completion, using synthetic rows with many tied values."""

import numpy as np
import pytest

from staycast.models import branches, histograms, pages, sweeps
from tests.blocks import make_sampled_branch, make_synthetic_block

LAYOUTS = {
    "mixed": {},
    "numbers with many bins": {"indicators": (), "bins": (256, 40, 256)},
    "numbers with few bins": {"indicators": (), "bins": (3, 1, 32)},
    "categories": {"indicators": (2, 300, 5), "bins": ()},
    "many categories": {"indicators": (900,)},
}


def grow_page_records(frontier, codes, weight, targets, growth_config) -> list[dict]:
    arrays = {
        "node": frontier.node,
        "weight": weight,
        "targets": targets,
        "codes": codes.ravel(),
    }
    batches = iter([histograms.build_histogram_batch(("m", 0, ""), frontier, arrays)])
    return list(pages.records(branches.grow_branches(batches, {"m": growth_config})))


def assert_pages_match_histogram_method(branch: tuple) -> None:
    expected = [
        {"model": "m", "first_tree": 0} | page
        for page in branches.grow_by_histograms("", *branch)
    ]
    np.testing.assert_equal(grow_page_records(*branch), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("offer", [{}, {"offered": 2}])
@pytest.mark.parametrize(
    "limits", [{}, {"min_leaf": 4}, {"min_split": 100, "max_depth": 5}]
)
def test_branch_pages_match_histogram_method(monkeypatch, layout, offer, limits):
    monkeypatch.setattr(sweeps, "_PORTION", 2_000)
    assert_pages_match_histogram_method(
        make_sampled_branch(
            *make_synthetic_block(1_500, **LAYOUTS[layout], **offer, **limits)
        )
    )


@pytest.mark.parametrize("factor", [0, 10**7, 10**9])
def test_label_sums_are_exact_at_any_magnitude(factor):
    block, growth_config = make_synthetic_block(500)
    assert_pages_match_histogram_method(
        make_sampled_branch(
            block._replace(targets=block.targets * factor + 1), growth_config
        )
    )


def test_branch_aggregates_under_half_the_codes_of_full_node_scans(monkeypatch):
    input_sizes = []
    histogram_sum = histograms._summed
    sweep_sum = sweeps._summed
    monkeypatch.setattr(
        histograms,
        "_summed",
        lambda *args: input_sizes.append(args[0].size) or histogram_sum(*args),
    )
    monkeypatch.setattr(
        sweeps,
        "_summed",
        lambda *args: input_sizes.append(args[3].size) or sweep_sum(*args),
    )
    block, growth_config = make_synthetic_block(20_000, max_depth=14)
    total_node_rows = sum(
        page["rows"].sum()
        for page in grow_page_records(*make_sampled_branch(block, growth_config))
    )
    assert 0 < sum(input_sizes) < total_node_rows * (len(block.codes) - 1) / 2


@pytest.mark.parametrize("offset", [0, 10**4, -(10**6), 10**9])
@pytest.mark.parametrize("settings", [{}, {"offered": 2}, {"min_leaf": 4}])
def test_rounding_does_not_affect_splits_for_small_relative_label_differences(
    offset, settings
):
    block, growth_config = make_synthetic_block(8_000, max_depth=12, **settings)
    noise = np.random.default_rng(1).integers(3, size=len(block.seeds))
    branch = make_sampled_branch(block._replace(targets=offset + noise), growth_config)
    assert sweeps.Rows.of(*branch[1:])
    assert_pages_match_histogram_method(branch)


def test_exact_gain_is_computed_for_few_candidate_splits_per_node(monkeypatch):
    candidate_counts = []
    original_gains = sweeps._gains
    monkeypatch.setattr(
        sweeps,
        "_gains",
        lambda *args: candidate_counts.append(args[1].size) or original_gains(*args),
    )
    num_nodes = sum(
        len(page["cuts"])
        for page in grow_page_records(
            *make_sampled_branch(*make_synthetic_block(5_000, min_split=10))
        )
    )
    assert num_nodes <= sum(candidate_counts) < 5 * num_nodes
