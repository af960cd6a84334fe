"""Tests for deep random forests, using synthetic data with a known signal."""

import math
import tracemalloc
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from staycast.models import forests as forests_module
from staycast.models import histograms, pages
from staycast.models.forests import Forests
from staycast.models.layout import Layout
from staycast.models.pages import BINS, NO_SPLIT
from staycast.models.params import ForestParams, ForestSpec
from staycast.models.search import grid_search
from staycast.models.votes import Pruning
from staycast.operators.splitting import assign_fold
from staycast.session import run_together
from staycast.settings import FOREST_TASK_ROWS
from staycast.sources.small import create_local_df
from tests.support import assert_same_rows, column, new_session_with_conf

FEATURES = ("strong", "weak", "flag", "noise", "constant")
PARAMS = ForestParams(trees=12, max_depth=6, min_split=10, min_leaf=2)
LAYOUT = Layout.of_numbers(FEATURES)
TRAINING_ROWS = 400
PRUNINGS = [Pruning(5, 4, 30), Pruning(12, 1, 10)]

# Models fitted together. The "relabelled" model gets an outlier label in its first row.
MODELS = {
    "m": PARAMS,
    "sqrt": replace(PARAMS, max_features="sqrt"),
    "relabelled": PARAMS,
    "sampled": replace(PARAMS, trees=40, sample_share=0.1),
    **{str(pruning): replace(PARAMS, **pruning._asdict()) for pruning in PRUNINGS},
}

_rng = np.random.default_rng(11)
X = np.column_stack(
    [
        _rng.integers(-20, 20, 600),
        _rng.normal(size=600),
        _rng.random(600) < 0.3,
        _rng.integers(0, 9, 600),
        np.full(600, 3),
    ]
).astype(np.float32)
Y = np.round(100 + 3 * X[:, 0] + 5 * X[:, 1] + 20 * X[:, 2] + _rng.normal(0, 5, 600), 3)


def examples(spark, models=("m",), count=len(Y)):
    rows = [
        (
            model,
            str(row),
            X[row].tolist(),
            9_999.0 if (model, row) == ("relabelled", 0) else float(Y[row]),
        )
        for model in models
        for row in range(count)
    ]
    return create_local_df(
        spark, rows, "model string, id string, features array<float>, label double"
    )


def fit(spark) -> Forests:
    specs = {model: ForestSpec(LAYOUT, params) for model, params in MODELS.items()}
    return Forests.fit(examples(spark, MODELS, TRAINING_ROWS), specs)


def collect_predictions(forests: Forests, model: str, *columns: str) -> np.ndarray:
    predictions_df = forests.predict(
        examples(forests.pages.sparkSession, [model])
    ).select(expr("int(id)"), *columns)
    return np.array(sorted(predictions_df.collect()), float).T[1:].squeeze()


def collect_trees(forests: Forests, model: str) -> list[SimpleNamespace]:
    """Collect the model's trees as linked nodes. ``sides`` holds a node's children and is empty for a leaf."""
    pages_by_key = {
        (page.first_tree, page.path): page
        for page in forests.pages.filter(col("model") == model).collect()
    }

    def iter_nodes(first_tree: int, path: str) -> Iterator[SimpleNamespace]:
        if page := pages_by_key.get((first_tree, path)):
            children = iter(
                [
                    node
                    for digit in "01"
                    for node in iter_nodes(first_tree, path + digit)
                ]
            )
            for index, split in enumerate(page.cuts):
                node = SimpleNamespace(
                    value=page["values"][index] / 1e6,
                    gain=page.gains[index] / 1e8,
                    sides=[],
                )
                node.rows = page.rows[index]
                if split != NO_SPLIT:
                    node.feature = split // BINS - 1
                    node.threshold = forests.thresholds[model][node.feature][
                        split % BINS - 1
                    ]
                    for side in (2 * index, 2 * index + 1):
                        leaf = SimpleNamespace(
                            value=page.side_values[side] / 1e6,
                            gain=0,
                            sides=[],
                            rows=None,
                        )
                        node.sides.append(next(children) if page.grows[side] else leaf)
                yield node

    return [
        root
        for first_tree, path in sorted(pages_by_key)
        if not path
        for root in iter_nodes(first_tree, path)
    ]


def squared_error(rows: np.ndarray, weights: np.ndarray) -> float:
    return np.sum(
        weights[rows] * (Y[rows] - np.average(Y[rows], weights=weights[rows])) ** 2
    )


def compute_split_gain(
    rows: np.ndarray, weights: np.ndarray, feature: int, threshold: float
) -> float:
    sides = rows[X[rows, feature] <= threshold], rows[X[rows, feature] > threshold]
    if min(map(len, sides)) < PARAMS.min_leaf:
        return 0
    return squared_error(rows, weights) - sum(
        squared_error(side, weights) for side in sides
    )


def find_best_gain(
    rows: np.ndarray, weights: np.ndarray, thresholds: list[list[float]]
) -> float:
    """Return the largest reduction in squared error by brute-force search over all candidate splits."""
    return max(
        compute_split_gain(rows, weights, feature, split)
        for feature, splits in enumerate(thresholds)
        for split in splits
    )


def predict_tree(node: SimpleNamespace, features: np.ndarray) -> float:
    return (
        predict_tree(
            node.sides[float(features[node.feature]) > node.threshold], features
        )
        if node.sides
        else node.value
    )


@pytest.fixture(scope="module")
def draws(spark) -> np.ndarray:
    """Return the bootstrap sample count for each tree and training row."""
    seeds = column(
        spark.range(TRAINING_ROWS).selectExpr(
            f"xxhash64({PARAMS.seed}L, string(id)) AS seed"
        ),
        "seed",
    )
    return pages.draws(
        np.array(seeds).view(np.uint64), np.arange(PARAMS.trees)[:, None], 1.0
    )


@pytest.fixture(scope="module")
def fits(spark) -> dict[str, Forests]:
    """Fit the same forests with the default task row limit and a low one that finely partitions rows and nodes."""
    low_limit_session = new_session_with_conf(spark, {FOREST_TASK_ROWS.setting: 100})
    return run_together(
        spark,
        {"whole": partial(fit, spark), "divided": partial(fit, low_limit_session)},
    )


@pytest.fixture(params=["whole", "divided"])
def forests(request, fits) -> Forests:
    return fits[request.param]


@pytest.fixture
def sent(monkeypatch) -> list:
    """Capture every DataFrame of blocks and pages shuffled during the test."""
    original_send = forests_module._send_to_blocks
    shuffled_dfs = []

    def record_shuffle(*args):
        shuffled_dfs.append(original_send(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(forests_module, "_send_to_blocks", record_shuffle)
    return shuffled_dfs


@pytest.mark.parametrize("share", [1, 0.05])
def test_bootstrap_counts_follow_poisson_distribution(share):
    seeds = np.random.default_rng(3).integers(2**63, size=1_000).astype(np.uint64)
    counts = np.bincount(
        pages.draws(seeds, np.arange(100)[:, None], share).ravel(), minlength=5
    )
    for k in range(5):
        probability = math.exp(-share) * share**k / math.factorial(k)
        assert counts[k] / 100_000 == pytest.approx(probability, abs=0.006)


def test_split_thresholds_separate_distinct_values_or_quantiles(fits):
    strong, weak, flag, _, constant = fits["whole"].thresholds["m"]
    assert (strong, flag, constant) == (
        [value + 0.5 for value in range(-20, 19)],
        [0.5],
        [],
    )
    assert len(weak) == BINS - 1
    assert np.bincount(np.searchsorted(weak, X[:TRAINING_ROWS, 1])).max() < 10


def test_every_node_uses_best_split_within_constraints(forests, draws):
    for root, weights in zip(collect_trees(forests, "m")[:3], draws, strict=False):
        stack = [(root, 0, np.flatnonzero(weights))]
        while stack:
            node, depth, rows = stack.pop()
            can_split = depth < PARAMS.max_depth and len(rows) >= PARAMS.min_split
            assert node.rows == (len(rows) if can_split else None)
            assert node.value == pytest.approx(
                np.average(Y[rows], weights=weights[rows]), abs=1e-6
            )
            best_gain = (
                find_best_gain(rows, weights, forests.thresholds["m"])
                if can_split
                else 0
            )
            assert node.gain == pytest.approx(best_gain, rel=1e-5)
            if best_gain:
                assert compute_split_gain(
                    rows, weights, node.feature, node.threshold
                ) == pytest.approx(best_gain)
                is_left = X[rows, node.feature] <= node.threshold
                stack += [
                    (node.sides[0], depth + 1, rows[is_left]),
                    (node.sides[1], depth + 1, rows[~is_left]),
                ]


@pytest.mark.parametrize("model", ["m", "sqrt", "sampled"])
def test_task_row_limit_does_not_affect_predictions(fits, model):
    assert fits["whole"].pages.filter("path LIKE '%1%'").isEmpty()
    assert not fits["divided"].pages.filter("path LIKE '%1%'").isEmpty()
    baseline, partitioned = (
        collect_predictions(fitted, model, "prediction", "oob_trees", "oob_prediction")
        for fitted in fits.values()
    )
    np.testing.assert_array_equal(baseline, partitioned)


def test_task_row_limit_does_not_affect_feature_importances(fits):
    baseline, partitioned = (
        sorted(fitted.importances().collect()) for fitted in fits.values()
    )
    assert baseline == partitioned


def test_predictions_average_all_trees_or_out_of_bag_trees(fits, draws):
    fitted = fits["whole"]
    tree_predictions = np.array(
        [
            [predict_tree(tree, features) for features in X[:TRAINING_ROWS]]
            for tree in collect_trees(fitted, "m")
        ]
    )
    prediction, oob_trees, oob = collect_predictions(
        fitted, "m", "prediction", "oob_trees", "oob_prediction"
    )[:, :TRAINING_ROWS]
    assert prediction == pytest.approx(tree_predictions.mean(axis=0))
    assert oob_trees.tolist() == (draws == 0).sum(axis=0).tolist()
    assert oob == pytest.approx(
        np.ma.array(tree_predictions, mask=draws > 0).mean(axis=0).filled(np.nan),
        nan_ok=True,
    )


def test_own_label_does_not_leak_into_out_of_bag_prediction(forests):
    before, after = (
        collect_predictions(forests, model, "prediction", "oob_prediction")[:, 0]
        for model in ("m", "relabelled")
    )
    assert after[0] > before[0] + 100
    assert after[1] == before[1]


def test_forest_learns_known_signal(fits):
    errors = (collect_predictions(fits["whole"], "m", "prediction") - Y)[TRAINING_ROWS:]
    assert np.sqrt(np.mean(errors**2)) < 0.25 * Y.std()
    importances = {
        row.feature: row.importance
        for row in fits["whole"].importances().filter("model = 'm'").collect()
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert sorted(importances, key=importances.get, reverse=True) == [
        "strong",
        "flag",
        "weak",
        "noise",
        "constant",
    ]
    assert importances["constant"] == 0


def test_pruned_predictions_match_forest_fitted_with_same_limits(forests):
    pruned_df = forests.predict_pruned(examples(forests.pages.sparkSession), PRUNINGS)
    actual = sorted(pruned_df.selectExpr("pruning", "int(id)", "prediction").collect())
    expected = [
        collect_predictions(forests, str(pruning), "prediction") for pruning in PRUNINGS
    ]
    assert [row.prediction for row in actual] == np.concatenate(expected).tolist()


@pytest.mark.parametrize("task_rows", [FOREST_TASK_ROWS.default, 70])
def test_save_and_load_preserve_predictions_for_any_task_row_limit(
    spark, forests, tmp_path, task_rows
):
    forests.save(str(tmp_path / "forests"))
    loaded = Forests.load(
        new_session_with_conf(spark, {FOREST_TASK_ROWS.setting: task_rows}),
        str(tmp_path / "forests"),
    )
    assert loaded.specs == forests.specs
    assert (
        collect_predictions(loaded, "m", "prediction").tolist()
        == collect_predictions(forests, "m", "prediction").tolist()
    )


def test_fit_is_independent_of_row_order_and_other_models(spark, fits):
    standalone = Forests.fit(
        examples(spark, count=TRAINING_ROWS).repartition(5, "label"),
        {"m": ForestSpec(LAYOUT, PARAMS)},
    )
    assert (
        collect_predictions(standalone, "m", "prediction").tolist()
        == collect_predictions(fits["whole"], "m", "prediction").tolist()
    )


def test_rows_are_partitioned_across_tasks_without_per_tree_replication(
    spark, monkeypatch
):
    original_send = forests_module._send_to_blocks
    shuffled_dfs = []

    def record_shuffle(*args):
        shuffled_dfs.append(original_send(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(forests_module, "_send_to_blocks", record_shuffle)
    fitted = Forests.fit(
        examples(spark), {"m": ForestSpec(LAYOUT, ForestParams(trees=300, max_depth=2))}
    )
    fitted.predict(examples(spark))
    assert len(shuffled_dfs) == 3
    for shuffled_df in shuffled_dfs:
        block_sizes = column(
            shuffled_df.filter("slots IS NOT NULL").selectExpr("size(slots) AS slots"),
            "slots",
        )
        assert max(block_sizes) < sum(block_sizes) == len(Y) * (len(FEATURES) + 1)


def test_deep_trees_do_not_scan_blocks_once_per_level(spark, sent):
    fitted = Forests.fit(
        examples(spark), {"m": ForestSpec(LAYOUT, ForestParams(trees=3))}
    )
    assert fitted.pages.selectExpr("max(length(path))").first()[0] > 10
    assert len(sent) == 4


@pytest.mark.parametrize(
    "name, task_rows", [("whole", FOREST_TASK_ROWS.default), ("divided", 100)]
)
def test_subtree_training_matches_level_wise_aggregation(
    spark, fits, monkeypatch, name, task_rows
):
    monkeypatch.setattr(forests_module, "_ALWAYS_SUMMED_LEVELS", PARAMS.max_depth)
    level_wise = fit(
        new_session_with_conf(spark, {FOREST_TASK_ROWS.setting: task_rows})
    )
    assert sorted(level_wise.pages.collect()) == sorted(fits[name].pages.collect())


def test_prediction_bounds_forest_replicas_and_bytes_per_node(spark, sent):
    fitted = Forests.fit(
        examples(spark), {"m": ForestSpec(LAYOUT, ForestParams(trees=30))}
    )
    node_count = fitted.pages.selectExpr("sum(size(cuts))").first()[0]
    low_limit_session = new_session_with_conf(spark, {FOREST_TASK_ROWS.setting: 100})
    replace(
        fitted, pages=low_limit_session.read.parquet(*fitted.pages.inputFiles())
    ).predict(examples(low_limit_session))
    replicas_df = sent[-1].filter("path IS NOT NULL")
    assert replicas_df.select("task").distinct().count() == 2
    assert replicas_df.toArrow().nbytes < 2 * 12 * node_count


def test_block_aggregation_has_bounded_peak_memory(spark, sent):
    feature_names = [f"x{index}" for index in range(60)]
    features_sql = f"transform(sequence(1, {len(feature_names)}), x -> float(pmod(hash(id, x), 50))) AS features"
    train_df = spark.range(20_000).selectExpr(
        "'m' AS model", "string(id) AS id", features_sql, "double(id % 7) AS label"
    )
    fitted = Forests.fit(
        train_df,
        {
            "m": ForestSpec(
                Layout.of_numbers(feature_names), ForestParams(trees=5, max_depth=1)
            )
        },
    )
    block = sent[0].filter("task = 0").toArrow()

    tracemalloc.start()
    try:
        batches = list(
            histograms.sum_block(
                iter(block.to_batches()), 0, fitted._growths(), branch_rows=0
            )
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(batches) == 1
    assert peak < 2_000_000 + 8 * len(block["slots"][0])


def test_feature_subsampling_varies_root_split(fits):
    root_features = [
        {root.feature for root in collect_trees(fits["whole"], model)}
        for model in ("m", "sqrt")
    ]
    assert root_features[0] == {0}
    assert len(root_features[1]) > 2


def test_forest_learns_from_small_bootstrap_samples(fits):
    assert np.mean(
        [root.rows for root in collect_trees(fits["whole"], "sampled")]
    ) == pytest.approx(38, abs=4)
    errors = (collect_predictions(fits["whole"], "sampled", "prediction") - Y)[
        TRAINING_ROWS:
    ]
    assert np.sqrt(np.mean(errors**2)) < 0.5 * Y.std()


@pytest.mark.parametrize("task_rows", [1_000, 100])
def test_splits_close_values_and_rare_categories_but_not_identical_rows(
    spark, task_rows
):
    cases = {
        "close": (Layout.of_numbers(["x"]), "139 + id % 2", "10 + id % 2 * 100"),
        "category": (
            Layout((*map(str, range(20_000)),), (20_000,)),
            "if(id < 40, 17777, id)",
            "if(id < 40, 110, 10)",
        ),
        "copies": (Layout.of_numbers(["x"]), "1", "2.5"),
    }
    structs_sql = ", ".join(
        f"('{model}' AS model, array(float({x})), double({y}))"
        for model, (_, x, y) in cases.items()
    )
    session = new_session_with_conf(spark, {FOREST_TASK_ROWS.setting: task_rows})
    train_df = session.range(400).selectExpr(
        "string(id) AS id", f"inline(array({structs_sql})) AS (model, features, label)"
    )
    specs = {model: ForestSpec(layout, PARAMS) for model, (layout, *_) in cases.items()}
    fitted = Forests.fit(train_df, specs | {"untrained": specs["copies"]})

    untrained_df = train_df.filter("model = 'copies'").withColumn(
        "model", lit("untrained")
    )
    predictions = fitted.predict(train_df.union(untrained_df)).collect()
    assert all(
        row.prediction == (None if row.model == "untrained" else row.label)
        for row in predictions
    )
    nonzero_importances = sorted(
        fitted.importances().filter("importance != 0").collect()
    )
    assert nonzero_importances == [("category", "17776", 1), ("close", "x", 1)]


def test_grid_search_matches_fitting_each_candidate_separately(spark):
    grid = [
        ForestParams(4, 3, 2, 1, "sqrt"),
        ForestParams(6, 0, 20, 1, "sqrt"),
        ForestParams(6, 3, 2, 4, "sqrt"),
    ]
    folds_df = examples(spark).withColumn("fold", assign_fold("id", 2))
    specs = {
        str(index): ForestSpec(LAYOUT, candidate)
        for index, candidate in enumerate(grid)
    }
    replicated_df = folds_df.withColumn("model", explode(lit(list(specs))))
    predictions_df = Forests.fit(replicated_df.filter("fold = 0"), specs).predict(
        replicated_df.filter("fold = 1")
    )
    mse_by_model = dict(
        predictions_df.groupBy("model")
        .agg(expr("avg(pow(prediction - label, 2))"))
        .collect()
    )

    results_df = grid_search(examples(spark), LAYOUT, grid, folds=2)
    expected = [
        {
            "trees": candidate.trees,
            "min_leaf": candidate.min_leaf,
            "mse": mse_by_model[str(index)],
        }
        for index, candidate in enumerate(grid)
    ]
    assert_same_rows(
        results_df.selectExpr("trees", "min_leaf", "fold_mse[1] AS mse"), expected
    )


@pytest.mark.parametrize(
    "settings",
    [{"trees": 0}, {"min_split": 1}, {"max_depth": 61}, {"max_features": "half"}],
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        ForestParams(**settings)
