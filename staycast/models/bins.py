"""Bin features once and pack examples into blocks for random forest training and prediction."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycast.models.pages import BIN_BITS, BINS, EVERY_ROW
from staycast.models.params import ForestSpec
from staycast.sources.small import collect_bounded

# Candidate split thresholds, in ascending order, for each entry of the feature array.
Thresholds = Sequence[Sequence[float]]

_BLOCK_SCHEMA = "task int, model string, ids array<string>, seeds array<long>, targets array<long>, slots array<int>"


def fit_thresholds(
    examples: DataFrame, specs: Mapping[str, ForestSpec]
) -> dict[str, Thresholds]:
    """Compute each model's split thresholds: midpoints of adjacent values, using up to 256 per numeric feature.

    Features with at most 256 distinct values use them all. Otherwise the first 256 in ``row_seed`` order are used,
    which approximates quantile spacing and is independent of the file layout.
    """
    sampled_df = (
        examples.selectExpr(
            "model", "row_seed", "posexplode(features) AS (entry, value)"
        )
        .groupBy("model", "entry", "value")
        .agg(
            expr(
                "row_number() OVER (PARTITION BY model, entry ORDER BY min(row_seed), value) AS place"
            )
        )
        .filter(f"place <= {BINS}")
        .groupBy("model", "entry")
        .agg(expr("array_sort(collect_list(double(value))) AS values"))
    )
    thresholds = {
        model: [[] for _ in spec.layout.indicators] for model, spec in specs.items()
    }
    for model, entry, values in collect_bounded(
        sampled_df, sum(map(len, thresholds.values())), "feature entries"
    ):
        if not np.isfinite(values).all():
            raise ValueError("features must be finite numbers")
        if not specs[model].layout.indicators[entry]:
            thresholds[model][entry] = (np.add(values[:-1], values[1:]) / 2).tolist()
    return thresholds


def feature_positions(spec: ForestSpec) -> np.ndarray:
    """Map each feature index to its slot position in a packed row. Feature 0 and position 0 are for ``EVERY_ROW``."""
    widths = [1, *(max(n_indicators, 1) for n_indicators in spec.layout.indicators)]
    return np.repeat(np.arange(len(widths)), widths)


def code_bits(spec: ForestSpec, thresholds: Thresholds) -> tuple[int, ...]:
    """Return the bit width of the highest bin or indicator index for each entry of a packed row."""
    max_codes = (
        count or len(splits)
        for count, splits in zip(spec.layout.indicators, thresholds, strict=True)
    )
    return 0, *(code.bit_length() for code in max_codes)


def pack_blocks(
    df: DataFrame, specs: Mapping[str, ForestSpec], thresholds: Mapping[str, Thresholds]
) -> DataFrame:
    """Bin and pack the examples of each ``task`` into one row of arrays. Each task must belong to a single model."""
    indicators = {model: spec.layout.indicators for model, spec in specs.items()}

    def pack_block(table: pa.Table) -> pa.Table:
        model = table["model"][0].as_py()
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )
        slots = [np.full(table.num_rows, EVERY_ROW, np.int32)]
        feature_idx = 1
        for column, n_indicators, splits in zip(
            features.T, indicators[model], thresholds[model], strict=True
        ):
            codes = (
                column.astype(np.int64)
                if n_indicators
                else np.searchsorted(splits, column)
            )
            slot = (
                ((feature_idx + codes - 1) << BIN_BITS) + 1
                if n_indicators
                else (feature_idx << BIN_BITS) + codes
            )
            slots.append((slot * (codes > 0)).astype(np.int32))
            feature_idx += max(n_indicators, 1)
        arrays = [table[name].combine_chunks() for name in ("id", "row_seed", "target")]
        arrays.append(np.stack(slots, axis=1).ravel())
        list_arrays = (
            pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
        )
        names = ["task", "model", "ids", "seeds", "targets", "slots"]
        return pa.table([table["task"][:1], table["model"][:1], *list_arrays], names)

    return df.groupBy("task").applyInArrow(pack_block, _BLOCK_SCHEMA)
