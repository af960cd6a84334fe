"""One deep random forest per cohort: tuning, training, persistence, prediction and feature selection."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import case_when, derive_columns, is_in
from staycast.models.dataset import EXAMPLE_COLUMNS, Features, ModelData, to_examples
from staycast.models.forests import Forests
from staycast.models.layout import Layout
from staycast.models.params import ForestParams, ForestSpec
from staycast.models.search import PARAM_GRID, grid_search
from staycast.operators import metrics
from staycast.operators.cohorts import BASE, COHORTS, LABEL, Cohort
from staycast.operators.encoding import OneHotEncoding, recode_categories
from staycast.session import short_methods
from staycast.sources.folders import Folder
from staycast.sources.scratch import checkpoint
from staycast.sources.small import materialize_bounded

SCORED_SPLITS = ("train", "test")

_ENCODING_FILE = "encoding.json"


def predict_splits(
    forests: Forests, examples: DataFrame, splits: Sequence[str] = SCORED_SPLITS
) -> DataFrame:
    """Score the examples in the given splits. Out-of-bag columns are null except for training rows."""
    return derive_columns(
        forests.predict(examples.filter(is_in("split", splits))),
        oob_trees="if(split = 'train', oob_trees, NULL)",
        oob_prediction="if(split = 'train', oob_prediction, NULL)",
    )


@dataclass(frozen=True)
class CohortExamples:
    """Checkpointed train and test examples for a set of cohorts, with their feature names and encoding."""

    rows: DataFrame
    features: Features
    encoding: OneHotEncoding

    @classmethod
    def of(cls, data: ModelData, features: Features) -> "CohortExamples":
        examples = data.examples(features).filter(is_in("split", SCORED_SPLITS))
        with short_methods(examples.sparkSession):
            rows = checkpoint(
                examples.select(
                    "cohort", "admission_id", "split", LABEL, *EXAMPLE_COLUMNS
                )
            )
        return cls(rows, features, data.encoding)

    def tune_on_base(self, sample_share: float = 1.0) -> DataFrame:
        """Run a grid search on the base cohort's training split. The best parameters are used for all cohorts."""
        grid = [
            replace(candidate, sample_share=sample_share) for candidate in PARAM_GRID
        ]
        train_df = self.rows.filter(f"{BASE.owns_row} AND split = 'train'")
        return grid_search(
            train_df, Layout.of(self.features[BASE], self.encoding), grid
        )


@dataclass(frozen=True)
class CohortScorer:
    """Scores complete rows from any cohort using that cohort's forest, features and encoding."""

    forests: Forests
    encoding: OneHotEncoding

    def score(self, clean: DataFrame) -> DataFrame:
        """Recode a materialized union of cohort rows and add ``indicators`` and ``predicted_hours``.

        The label is not required. Categories not seen in training set no indicator.
        """
        specs = self.forests.specs
        features = {
            cohort: specs[cohort.name].features
            for cohort in COHORTS
            if cohort.name in specs
        }
        indicators_sql = case_when(
            (cohort.owns_row, self.encoding.active_names(cohort.columns))
            for cohort in features
        )
        missing_columns = {
            name: "NULL"
            for cohort in features
            for name in cohort.extra_columns
            if name not in clean.columns
        }
        examples = to_examples(
            recode_categories(derive_columns(clean, **missing_columns)),
            features,
            self.encoding,
        )
        scored_df = self.forests.predict(examples)
        return scored_df.selectExpr(
            *clean.columns,
            f"{indicators_sql} AS indicators",
            "prediction AS predicted_hours",
        )

    def save(self, path: str) -> None:
        """Save the forests and encoding to a new directory."""
        self.forests.save(path)
        Folder(self.forests.pages.sparkSession, path).write_text(
            _ENCODING_FILE, json.dumps(asdict(self.encoding))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CohortScorer":
        encoding = OneHotEncoding.from_dict(
            json.loads(Folder(spark, path).read_text(_ENCODING_FILE))
        )
        return cls(Forests.load(spark, path), encoding)


@dataclass(frozen=True)
class CohortForests:
    """Fitted forests keyed by cohort name, with those cohorts' ``examples``."""

    examples: CohortExamples
    forests: Forests

    @classmethod
    def fit(cls, examples: CohortExamples, params: ForestParams) -> "CohortForests":
        """Fit each cohort's forest on its training split."""
        layouts = {
            cohort.name: Layout.of(names, examples.encoding)
            for cohort, names in examples.features.items()
        }
        specs = {model: ForestSpec(layout, params) for model, layout in layouts.items()}
        return cls(
            examples, Forests.fit(examples.rows.filter("split = 'train'"), specs)
        )

    def save(self, path: str) -> None:
        """Save the forests and encoding to a new directory that ``CohortScorer`` can load."""
        CohortScorer(self.forests, self.examples.encoding).save(path)

    def predictions(self, splits: Sequence[str] = SCORED_SPLITS) -> DataFrame:
        """Return the stays in the given splits with their ``label``, ``prediction`` and out-of-bag columns."""
        return predict_splits(self.forests, self.examples.rows, splits).drop(
            "model", "id", "features"
        )

    def metrics(self) -> DataFrame:
        """Compute error metrics per cohort for the ``train``, ``test`` and ``oob`` splits."""
        return metrics.split_metrics(self.predictions(), ["cohort"])

    @cached_property
    def importances(self) -> DataFrame:
        """Each cohort's features with their importance and rank, and whether they pass the importance threshold."""
        ranked_df = metrics.rank_features(
            self.forests.importances().withColumnRenamed("model", "cohort"), ["cohort"]
        )
        return materialize_bounded(
            ranked_df, sum(map(len, self.examples.features.values())), "features"
        )

    def important_features(self) -> Mapping[Cohort, list[str]]:
        """Return the sorted names of the features that pass the importance threshold, per cohort."""
        selected = sorted(
            self.importances.filter("is_important").collect(),
            key=lambda row: row.feature,
        )
        return {
            cohort: [row.feature for row in selected if row.cohort == cohort.name]
            for cohort in self.examples.features
        }
