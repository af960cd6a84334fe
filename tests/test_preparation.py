"""Tests for one-hot encoding, outlier detection, train/test splits and regression metrics."""

import math
from collections import Counter

import pytest

from staycast.models.layout import Layout, build_feature_array_sql
from staycast.models.search import rank_candidates
from staycast.operators import metrics
from staycast.operators.encoding import OneHotEncoding, fit_one_hot
from staycast.operators.outliers import OutlierScreen, zscore_histogram
from staycast.operators.splitting import assign_fold, train_test_split
from staycast.sources.small import create_local_df
from tests.support import column, collect_dicts


def values(spark, items, schema="x string"):
    return create_local_df(spark, [(item,) for item in items], schema)


def fit_encoding(df) -> OneHotEncoding:
    return OneHotEncoding.from_vocabulary(fit_one_hot(df, ["x"]), ["x"])


class TestEncoding:
    def test_first_and_unseen_categories_encode_as_zeros(self, spark):
        encoded_df = fit_encoding(values(spark, "cab")).apply(
            values(spark, ["a", "c", "z", None])
        )
        assert encoded_df.columns == ["x_b", "x_c"]
        assert encoded_df.collect() == [(0, 0), (0, 1), (0, 0), (0, 0)]

    def test_numeric_categories_sort_numerically(self, spark):
        encoding = fit_encoding(values(spark, [18, 2, 10], "x int"))
        assert [indicator.name for indicator in encoding.indicators] == ["x_10", "x_18"]

    def test_names_with_special_characters_round_trip_through_parquet(
        self, spark, tmp_path
    ):
        df = values(spark, ["", "a", "A", "a#2", "b.`c`", "${spark.master}", "d, e\n"])
        encoding = fit_encoding(df)
        encoding.apply(df.selectExpr("x", "x AS original")).write.parquet(
            str(tmp_path / "encoded")
        )
        active_df = encoding.list_active(spark.read.parquet(str(tmp_path / "encoded")))
        assert active_df.columns == ["original", "indicators"]
        assert dict(active_df.collect()) == {
            category: [f"x_{category}"] if category else []
            for category in column(df, "x")
        }
        assert dict(df.selectExpr("x", encoding.active_names(["x"])).collect()) == dict(
            active_df.collect()
        )

    def test_adjacent_indicators_share_feature_array_entry(self, spark):
        feature_names = ["x_c", "n", "x_b", "x_d"]
        encoding = fit_encoding(values(spark, "abcd"))
        df = values(spark, ["c", "d", "z", None]).selectExpr("x", "7 AS n")
        arrays = column(
            df.selectExpr(
                f"{build_feature_array_sql(feature_names, encoding)} AS features"
            ),
            "features",
        )
        assert arrays == [[1, 7, 0], [0, 7, 2], [0, 7, 0], [0, 7, 0]]
        assert Layout.of(feature_names, encoding).indicators == (1, 0, 2)

    def test_high_cardinality_column_raises_instead_of_truncating(self, spark):
        ids_df = spark.range(10_002).selectExpr("string(id) AS x")
        with pytest.raises(ValueError, match="10001 category values"):
            fit_encoding(ids_df).apply(ids_df)


class TestOutliers:
    def flagged(self, spark, feature_values, feature="age"):
        rows = [
            ("base", str(index), float(value))
            for index, value in enumerate(feature_values)
        ]
        cohort_df = create_local_df(
            spark, rows, f"cohort string, admission_id string, {feature} double"
        )
        detector = OutlierScreen.fit(cohort_df)
        features_df = detector.flag_features(cohort_df)
        outliers = sorted(column(features_df.filter("is_outlier"), "feature_value"))
        assert Counter(column(detector.remove_outliers(cohort_df), feature)) == Counter(
            feature_values
        ) - Counter(outliers)
        return outliers, features_df

    def test_z_scores_use_population_stddev(self, spark):
        assert self.flagged(spark, [0] * 9 + [1, 5])[0] == [5]

    def test_value_at_threshold_is_not_an_outlier(self, spark):
        assert self.flagged(spark, [0] * 9 + [0.7])[0] == []

    def test_constant_feature_has_null_z_score(self, spark):
        outliers, features_df = self.flagged(spark, [0.1] * 23)
        assert outliers == []
        assert set(column(features_df, "z_score")) == {None}
        assert zscore_histogram(features_df).isEmpty()

    def test_clinical_limits_override_z_score(self, spark):
        assert self.flagged(spark, [9.9, 100, 100.1] + [10] * 40, "max_bmi")[0] == [
            9.9,
            100.1,
        ]

    def test_histogram_bins_include_integers_on_lower_edge(self, spark):
        histogram_df = zscore_histogram(
            self.flagged(spark, [0, 3, 6, 21, 29, 30])[1]
        ).orderBy("bin_no")
        assert column(histogram_df, "row_count") == [1, 1, 1, 0, 0, 0, 0, 1, 0, 2]


class TestSplits:
    def test_splits_match_fractions_and_are_independent_of_folds(self, spark):
        df = spark.range(30_000).select(
            train_test_split("id", 0.3, 0.2), assign_fold("id", 3)
        )
        split_fold_counts = Counter(map(tuple, df.collect()))
        expected = {"train": 3_000, "test": 2_000, "unused": 5_000}
        assert len(split_fold_counts) == 9
        assert all(
            abs(count - expected[split]) < 250
            for (split, _), count in split_fold_counts.items()
        )

    def test_split_is_independent_of_partitioning(self, spark):
        keys_df = spark.range(500)
        split = train_test_split("id", 0.8, 0.2)
        assert dict(keys_df.select("id", split).collect()) == dict(
            keys_df.repartition(7).select("id", split).collect()
        )


class TestMetrics:
    def test_metrics_use_label_mean_as_baseline(self, spark):
        pairs = [(1, 1), (2, 2), (3, 3), (4, 6), (100, None)]
        [result] = collect_dicts(
            metrics.regression_metrics(
                create_local_df(spark, pairs, "label double, prediction double"), []
            )
        )
        stddev = math.sqrt(1.25)
        assert result == pytest.approx(
            {
                "row_count": 4,
                "label_mean": 2.5,
                "baseline_rmse": stddev,
                "rmse": 1,
                "r2": 0.2,
                "gain": 1 - 1 / stddev,
            }
        )

    def test_constant_labels_give_null_r2_and_gain(self, spark):
        predictions_df = create_local_df(
            spark, [(0.1, 0.2)] * 7, "label double, prediction double"
        )
        result = metrics.regression_metrics(predictions_df, []).first()
        assert (result.baseline_rmse, result.r2, result.gain) == (0, None, None)

    def test_errors_and_means_by_day(self, spark):
        pairs = [(10, 16), (20, 18), (23, 23), (12, 30), (50, 20)]
        predictions_df = create_local_df(
            spark, pairs, "label double, prediction double"
        )
        expected_errors = [
            (0, 4, 2, 1, 5.5, 6.5, math.sqrt(91)),
            (2, 1, 0, 1, -30, 30, 30),
        ]
        assert (
            sorted(metrics.summarize_error_direction(predictions_df).collect())
            == expected_errors
        )
        expected_bins = [
            (0, 0, 3, 53 / 3, 19, 50),
            (0, 1, 1, 12, 30, 50),
            (2, 0, 1, 50, 20, 50),
        ]
        assert (
            sorted(metrics.actual_vs_predicted(predictions_df).collect())
            == expected_bins
        )

    def test_cv_rmse_is_square_root_of_mean_fold_mse(self, spark):
        rows = [
            (trees, 0, 2, 1, fold, mse)
            for trees in (100, 300)
            for fold, mse in [(2, 16), (0, 1), (1, 4)]
        ]
        schema = "trees int, max_depth int, min_split int, min_leaf int, fold int, mse double"
        smaller, larger = sorted(
            rank_candidates(create_local_df(spark, rows, schema)).collect()
        )
        assert (smaller.fold_mse, smaller.cv_rmse) == ([1, 4, 16], math.sqrt(7))
        assert (
            smaller.is_best,
            smaller.is_default,
            larger.is_best,
            larger.is_default,
        ) == (True, True, False, False)

    def test_features_rank_by_importance_and_then_by_name(self, spark):
        rows = [("m", "c", 0.01), ("m", "b", 0.495), ("m", "a", 0.495)]
        ranked_df = metrics.rank_features(
            create_local_df(spark, rows, "m string, feature string, importance double"),
            ["m"],
        )
        assert column(ranked_df.orderBy("importance_rank"), "is_important") == [
            True,
            True,
            False,
        ]
        assert column(metrics.top_features(ranked_df, 1), "feature") == ["a"]
