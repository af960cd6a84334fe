"""Shallow MLlib random forests for serving and follow-up analyses.

Model size is bounded by tree depth, regardless of data volume. Prediction is row-wise and needs no
shuffle, so the models also work in streaming queries.
"""

import json
import math
from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least, lit, struct

from staycast.functions.sql import complex_literal
from staycast.models.layout import Layout, build_feature_array_sql
from staycast.operators.encoding import OneHotEncoding, recode_categories
from staycast.operators.splitting import SEED
from staycast.sources.folders import Folder
from staycast.sources.small import collect_bounded

NUM_TREES = 30
MAX_DEPTH = 8
MIN_LEAF = 3

# Each partition shuffles its own histograms for all nodes, so partition size scales with the data, up to the larger value.
_PARTITION_ROWS = (2_500, 500_000)

_MANIFEST_FILE = "scorer.json"


@dataclass(frozen=True)
class CompactForest:
    """An MLlib forest and its feature ``layout``. ``model`` is None if there were no training rows.

    ``places`` lists the indicator indices passed to the model for each categorical entry, or None for a numeric entry.
    Indicators set in fewer training rows than the minimum leaf size can never be split on, so they are dropped.
    ``voting_share`` is the fraction of trees with a non-empty bootstrap sample, and ``label_range`` holds the minimum
    and maximum training label.
    """

    layout: Layout
    model: RandomForestRegressionModel | None = None
    places: list[list[int] | None] | None = None
    voting_share: float = 1.0
    label_range: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        layout: Layout,
        trees: int = NUM_TREES,
        max_depth: int = MAX_DEPTH,
        seed: int = SEED,
    ) -> "CompactForest":
        """Fit a forest on materialized examples with an ``id``, a ``label`` and a ``features`` array.

        MLlib samples by row position, so rows are partitioned and sorted by id to make the fit reproducible. An MLlib
        tree with an empty bootstrap sample predicts 0, so labels are shifted to start at 1 to detect such trees.
        """
        train_df = examples.select("id", "label", "features")
        row_count, min_label, max_label = train_df.selectExpr(
            "count(*)", "min(label)", "max(label)"
        ).first()
        if not row_count:
            return cls(layout)
        forest = cls(
            layout,
            places=_splittable_indices(train_df, layout),
            label_range=(min_label, max_label),
        )
        num_partitions = math.ceil(
            max(
                math.sqrt(row_count / min(_PARTITION_ROWS)),
                row_count / max(_PARTITION_ROWS),
            )
        )
        sorted_df = train_df.repartition(num_partitions, "id").sortWithinPartitions(
            "id"
        )
        regressor = RandomForestRegressor(
            featuresCol="_vector",
            numTrees=trees,
            maxDepth=max_depth,
            minInstancesPerNode=MIN_LEAF,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = regressor.fit(
            forest._with_vector(sorted_df).withColumn(
                "label", col("label") - min_label + 1
            )
        )
        num_voting_trees = sum(
            tree.predict(Vectors.sparse(model.numFeatures, {})) > 0
            for tree in model.trees
        )
        return replace(
            forest, model=model, voting_share=max(num_voting_trees, 1) / trees
        )

    def predict(self, examples: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add ``output_col``, the prediction from ``features`` averaged over trees with a non-empty bootstrap sample."""
        if self.model is None:
            return examples.withColumn(output_col, lit(None).cast("double"))
        min_label, max_label = map(lit, self.label_range)
        mean = col(output_col) / self.voting_share - 1 + min_label
        shifted_df = self.model.transform(
            self._with_vector(examples), {self.model.predictionCol: output_col}
        ).drop("_vector")
        # Clamp to the label range, which the mean can only leave through rounding error.
        return shifted_df.withColumn(
            output_col, least(greatest(mean, min_label), max_label)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error."""
        defaults = dict.fromkeys(self.layout.names, 0.0)
        if self.model is None:
            return defaults
        model_features, offset = [], 0
        for indices, num_indicators in zip(
            self.places, self.layout.indicators, strict=True
        ):
            model_features += (
                self.layout.names[offset + index - 1]
                for index in ([1] if indices is None else indices)
            )
            offset += max(num_indicators, 1)
        return defaults | dict(
            zip(
                model_features,
                self.model.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def _with_vector(self, examples: DataFrame) -> DataFrame:
        one_hot_sql = "(value, places) -> coalesce(transform(places, place -> float(place = value)), array(value))"
        values_sql = f"flatten(zip_with(features, {complex_literal(self.places, 'array<array<int>>')}, {one_hot_sql}))"
        return examples.withColumn("_vector", array_to_vector(expr(values_sql)))


@dataclass(frozen=True)
class StayScorer:
    """Scores complete cohort rows using a forest, its features and their encoding."""

    forest: CompactForest
    encoding: OneHotEncoding

    def score(self, stays: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` to cohort rows. The label is not required."""
        features = expr(
            build_feature_array_sql(self.forest.layout.names, self.encoding)
        )
        encoded_df = recode_categories(
            stays.select("*", struct("*").alias("_stay"))
        ).withColumn("features", features)
        return self.forest.predict(encoded_df, "predicted_hours").select(
            "_stay.*", "predicted_hours"
        )

    def save(self, path: str) -> None:
        """Save the forest and encoding to a new directory."""
        if self.forest.model is not None:
            self.forest.model.save(f"{path}/forest")
        manifest = {
            "forest": asdict(replace(self.forest, model=None)),
            "encoding": asdict(self.encoding),
        }
        Folder(SparkSession.active(), path).write_text(
            _MANIFEST_FILE, json.dumps(manifest)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StayScorer":
        folder = Folder(spark, path)
        manifest = json.loads(folder.read_text(_MANIFEST_FILE))
        model = (
            RandomForestRegressionModel.load(f"{path}/forest")
            if folder.holds("forest")
            else None
        )
        forest_kwargs = manifest["forest"] | {
            "layout": Layout.from_dict(manifest["forest"]["layout"]),
            "model": model,
        }
        return cls(
            CompactForest(**forest_kwargs),
            OneHotEncoding.from_dict(manifest["encoding"]),
        )


def _splittable_indices(df: DataFrame, layout: Layout) -> list[list[int] | None]:
    frequent_df = (
        df.selectExpr("posexplode(features) AS (entry, place)")
        .filter(
            f"{complex_literal(layout.indicators, 'array<int>')}[entry] > 0 AND place > 0"
        )
        .groupBy("entry", "place")
        .count()
        .filter(f"count >= {MIN_LEAF}")
    )
    indices = [[] if num_indicators else None for num_indicators in layout.indicators]
    for entry, index, _ in sorted(
        collect_bounded(frequent_df, len(layout.names), "indicators")
    ):
        indices[entry].append(int(index))
    return indices
