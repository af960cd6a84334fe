import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from staycast.models.compact import CompactForest
from staycast.models.layout import Layout
from staycast.operators.regimens import (
    REGIMEN_FEATURES,
    find_frequent_medication_pairs,
    with_regimen_features,
)
from staycast.sources.scratch import stage
from staycast.sources.small import create_local_df
from tests.support import assert_same_rows


def make_medications_df(spark, regimens: dict[str, list[str]]):
    rows = [
        (stay, name, float(len(stay)))
        for stay, medications in regimens.items()
        for name in medications
    ]
    return create_local_df(
        spark, rows, "admission_id string, medication string, hours double"
    )


def reference_medication_pairs(
    regimens: dict[str, list[str]], min_stays: int
) -> list[dict]:
    support = Counter(name for medications in regimens.values() for name in medications)
    hours_by_pair = defaultdict(list)
    for stay, medications in regimens.items():
        for pair in combinations(sorted(medications), 2):
            hours_by_pair[pair].append(len(stay))
    return [
        {
            "medication_a": medication_a,
            "medication_b": medication_b,
            "stays": len(stay_hours),
            "mean_hours": fmean(stay_hours),
            "lift": len(stay_hours)
            * len(regimens)
            / (support[medication_a] * support[medication_b]),
        }
        for (medication_a, medication_b), stay_hours in hours_by_pair.items()
        if len(stay_hours) >= min_stays
    ]


@pytest.mark.parametrize(
    ("min_stays", "slice_size"), [(3, 128), (3, 4), (1, 7), (5, 1)]
)
def test_frequent_pairs_match_reference_for_any_slice_size(
    spark, min_stays, slice_size
):
    rng = random.Random(5)
    medications = [f"drug {index}" for index in range(37)] + ["", "it's", "Ünï😀"]
    sizes = [40, 40, 30, 25, *(rng.randint(1, 8) for _ in range(50))]
    regimens = {
        "s'" * (index + 1): rng.sample(medications, size)
        for index, size in enumerate(sizes)
    }
    pairs_df = find_frequent_medication_pairs(
        make_medications_df(spark, regimens), min_stays, slice_size
    )
    assert_same_rows(pairs_df, reference_medication_pairs(regimens, min_stays))


def make_regimen_features_df(spark, stays: list[tuple]):
    """Build a DataFrame with regimen features from (admission_id, medications, hours, is_training) tuples."""
    stays_df = create_local_df(
        spark,
        stays,
        "admission_id string, names array<string>, label double, is_training boolean",
    )
    hours_sql = "if(is_training, cast(label AS decimal(18, 4)), NULL) AS hours"
    return with_regimen_features(
        stays_df,
        stays_df.selectExpr("admission_id", "explode(names) AS medication", hours_sql),
        slice_size=4,
    )


def test_effects_are_smoothed_means_without_target_leakage(spark):
    def compute_features(first_stay_hours: float) -> dict[str, list[float]]:
        training_stays = [
            ("1", "ab", first_stay_hours),
            ("2", "ab", 40),
            ("3", "ab", 40),
            ("4", "ac", 10),
            ("5", "c", 10),
        ]
        stays = [(*stay, True) for stay in training_stays] + [
            ("new", "abcd", 999, False),
            ("none", "", 5, False),
        ]
        features_df = make_regimen_features_df(
            spark,
            [(stay, list(medications), *rest) for stay, medications, *rest in stays],
        )
        return dict(features_df.select("admission_id", "regimen").collect())

    before = compute_features(40)
    after = compute_features(400)
    a, b, c, pair = 10 / 9, 30 / 8, -40 / 7, 22.5 / 8
    assert before["new"] == pytest.approx(
        [4, c, (a + b + c) / 3, b, pair, pair, pair], abs=1e-5
    )
    assert before["none"] == [0] * len(REGIMEN_FEATURES)
    assert before["1"] == after["1"] and before["new"] != after["new"]


def test_features_capture_rare_medication_and_pair_interaction_effects(spark):
    rng = random.Random(3)
    common_medications = [f"drug {index}" for index in range(50)]
    stays = []
    for index in range(1_500):
        medications = [
            *rng.sample(common_medications, 5),
            *rng.sample("uvwxyz", 2),
            *["rare"] * (index % 29 == 0),
        ]
        hours = (
            rng.gauss(50, 3)
            + 100 * ("rare" in medications)
            + 60 * ({"u", "v"} <= set(medications))
        )
        stays.append((str(index), medications[-7:], hours, index % 4 > 0))
    features_df = make_regimen_features_df(spark, stays)
    examples_df = stage(
        features_df.selectExpr(
            "admission_id AS id", "label", "regimen AS features", "names", "is_training"
        )
    )
    forest = CompactForest.fit(
        examples_df.filter("is_training"), Layout.of_numbers(REGIMEN_FEATURES)
    )
    predictions = forest.predict(examples_df.filter("NOT is_training")).collect()
    for signal_medications in ({"rare"}, {"u", "v"}):
        assert (
            fmean(
                abs(row.prediction - row.label)
                for row in predictions
                if signal_medications <= set(row.names)
            )
            < 20
        )
