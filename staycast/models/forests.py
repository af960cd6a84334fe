"""Deep random forest regressors, stored as DataFrames and trained with Spark aggregations and shuffles.

The study needs hundreds of deep trees, a minimum node size and out-of-bag predictions. MLlib supports neither of the
last two, and keeps every node in one process. Here neither the rows nor a forest are ever collected to one process:

1. Candidate split thresholds are fitted, and the rows are binned and partitioned into blocks, once (``bins``).
2. At each level, the current trees are replicated to the blocks (``pages``), which aggregate their rows by node and bin.
3. The partial histograms are shuffled by node and merged to find each node's best split (``histograms``).
4. Nodes with few enough rows are deferred. A final shuffle groups rows by those nodes and grows them out (``branches``).

For prediction, the trees are again replicated to the blocks, where their votes are summed (``votes``). A row is stored
once and shuffled at most once per tree that sampled it, regardless of depth. The same steps run at every data size, and
any number of forests can share them. The same rows and seed produce the same forest regardless of the cluster, file
layout and per-task row limit.

*Examples* are rows with a ``model`` name, a string ``id`` that is unique within the model, an ``array<float>`` of finite
``features`` in the model's layout and, for training, a double ``label``, which is rounded to four decimal places. They
are read several times.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate, count, pairwise

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from staycast.functions.sql import case_when, derive_columns, is_in, literal
from staycast.models import branches, histograms, pages, sweeps, votes
from staycast.models.bins import (
    Thresholds,
    code_bits,
    feature_positions,
    fit_thresholds,
    pack_blocks,
)
from staycast.models.branches import BRANCH_SCHEMA
from staycast.models.histograms import MAX_ROWS, PAGE_KEY, PAGE_SCHEMA, PARTIAL_SCHEMA
from staycast.models.layout import Layout
from staycast.models.pages import (
    BINS,
    LABEL_SCALE,
    NO_SPLIT,
    VALUE_SCALE,
    TrainingConfig,
)
from staycast.models.params import MAX_TREE_DEPTH, ForestParams, ForestSpec
from staycast.models.votes import CHAIN_SCHEMA, VOTE_SCHEMA, VOTING_COLUMNS, Pruning
from staycast.session import limit_arrow_batch_size, run_together
from staycast.settings import FOREST_TASK_ROWS, get_parallelism
from staycast.sources.folders import Folder
from staycast.sources.scratch import checkpoint, new_scratch_path
from staycast.sources.small import create_local_df

for _task_module in (pages, histograms, sweeps, branches, votes):
    cloudpickle.register_pickle_by_value(_task_module)

# Each block needs its own copy of the trees, so blocks added only for parallelism scale in size as well as in number.
_MIN_BLOCK_ROWS = 200

# The top levels have so few nodes that their histograms are small at any data size.
_ALWAYS_SUMMED_LEVELS = 3

# Approximate number of full-size branches a task grows sequentially, which keeps its input and output file small.
_BRANCHES_PER_TASK = 20

# Each block has a fixed overhead per page, so its row limit is this multiple of the branch row limit.
_BLOCK_FACTOR = 4

# Gains are summed in fixed point as four 32-bit digits with these place values.
_DIGIT_UNITS = (2.0**-16, 2.0**16, 2.0**48, 2.0**80)

_GROWTH_COLUMNS = (*PAGE_KEY, "first_share", "cuts", "grows", "rows_below")

_MANIFEST_FILE = "forests.json"


@dataclass(frozen=True)
class Forests:
    """Fitted forests, stored in the ``pages`` DataFrame. Models with no training rows are absent from ``trees_per_page``."""

    specs: Mapping[str, ForestSpec]
    thresholds: Mapping[str, Thresholds]
    trees_per_page: Mapping[str, int]
    pages: DataFrame

    def __post_init__(self) -> None:
        limit_arrow_batch_size(self.pages.sparkSession)

    @classmethod
    def fit(cls, examples: DataFrame, specs: Mapping[str, ForestSpec]) -> "Forests":
        """Fit each model's forest on its examples, using bootstrap sampling and the squared error criterion."""
        spark = examples.sparkSession
        seeded_df = _with_seeds(
            examples, specs, target=f"bigint(rint(label * {LABEL_SCALE}))"
        )
        jobs = {
            "rows": partial(_count_rows_per_model, examples, specs),
            "cuts": partial(fit_thresholds, seeded_df, specs),
        }
        row_counts, thresholds = run_together(spark, jobs).values()
        trees_per_page = {
            model: max(FOREST_TASK_ROWS.of(spark) // size, 1)
            for model, size in row_counts.items()
        }
        forests = cls(
            specs, thresholds, trees_per_page, create_local_df(spark, [], PAGE_SCHEMA)
        )
        if not row_counts:
            return forests
        if max(row_counts.values()) > MAX_ROWS:
            raise ValueError(f"a forest can count at most {MAX_ROWS} training rows")

        tasks = _assign_block_tasks(spark, row_counts)
        blocks = checkpoint(forests._blocks(seeded_df, tasks).drop("ids"))
        pages_path = new_scratch_path(spark, "forest")
        deferred_rows = 0
        for depth in count():
            observation = Observation()
            limit = _max_branch_rows(spark, depth + 1)
            metrics = _next_level_rows(f"> {limit}").alias("summed"), _next_level_rows(
                f"<= {limit}"
            ).alias("waiting")
            forests = forests._with_pages(
                forests._level(blocks, tasks, depth).observe(observation, *metrics),
                pages_path,
            )
            deferred_rows += observation.get["waiting"]
            if not observation.get["summed"]:
                return (
                    forests._with_pages(
                        forests._branches(blocks, tasks, deferred_rows), pages_path
                    )
                    if deferred_rows
                    else forests
                )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the mean over all trees as ``prediction``, or null for a model with no training rows.

        Also adds ``oob_trees``, the number of trees for which the row is out-of-bag, and their mean, ``oob_prediction``.
        For a training row, this is a held-out prediction. Trees with an empty bootstrap sample are excluded.
        """
        max_trees = max(spec.params.trees for spec in self.specs.values())
        predictions_df = self._vote(
            examples, [Pruning(max_trees, MAX_TREE_DEPTH, 0)]
        ).drop("pruning")
        return examples.join(predictions_df, ["model", "id"], "left")

    def predict_pruned(
        self, examples: DataFrame, prunings: Sequence[Pruning]
    ) -> DataFrame:
        """Predict once per pruning configuration, adding its index as ``pruning``.

        A split never depends on the stopping criteria applied below it, so each pruned forest predicts exactly
        like one fitted with the same limits, without retraining.
        """
        return examples.join(self._vote(examples, prunings), ["model", "id"])

    def importances(self) -> DataFrame:
        """Return the share of each tree's squared error reduction per ``model`` and ``feature``, averaged over trees.

        A model's importances sum to 1, or are all 0 if no tree has a split. All sums are order-independent.
        """
        tree_share_sql = (
            "try_divide(double(gain), sum(gain) OVER (PARTITION BY model, tree))"
        )
        model_share_sql = (
            "try_divide(double(sum(share)), sum(sum(share)) OVER (PARTITION BY model))"
        )
        shares_df = (
            self.pages.selectExpr(
                "model", "inline(arrays_zip(trees, cuts, gains)) AS (tree, cut, gain)"
            )
            .filter(f"cut != {NO_SPLIT}")
            .groupBy("model", "tree", expr(f"int(cut DIV {BINS} - 1) AS position"))
            .agg(
                expr(
                    f"cast({_deterministic_sum('gain')} / {LABEL_SCALE**2} AS decimal(38, 12)) AS gain"
                )
            )
            .withColumn("share", expr(f"cast({tree_share_sql} AS decimal(19, 18))"))
            .groupBy("model", "position")
            .agg(expr(f"{model_share_sql} AS share"))
        )
        feature_rows = [
            (model, *feature)
            for model, spec in self.specs.items()
            for feature in enumerate(spec.features)
        ]
        features_df = create_local_df(
            self.pages.sparkSession,
            feature_rows,
            "model string, position int, feature string",
        )
        joined_df = features_df.join(shares_df, ["model", "position"], "left")
        return joined_df.selectExpr(
            "model", "feature", "coalesce(share, 0) AS importance"
        )

    def save(self, path: str) -> None:
        """Save the forests with their feature names and settings to a new directory."""
        self.pages.write.parquet(f"{path}/pages")
        specs = {model: asdict(spec) for model, spec in self.specs.items()}
        manifest = {
            "specs": specs,
            "thresholds": self.thresholds,
            "trees_per_page": self.trees_per_page,
        }
        Folder(self.pages.sparkSession, path).write_text(
            _MANIFEST_FILE, json.dumps(manifest)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forests":
        manifest = json.loads(Folder(spark, path).read_text(_MANIFEST_FILE))
        specs = {
            model: ForestSpec(
                Layout.from_dict(spec["layout"]), ForestParams(**spec["params"])
            )
            for model, spec in manifest["specs"].items()
        }
        pages_df = spark.read.schema(PAGE_SCHEMA).parquet(f"{path}/pages")
        return cls(specs, manifest["thresholds"], manifest["trees_per_page"], pages_df)

    def _blocks(self, seeded_df: DataFrame, tasks: Mapping[str, range]) -> DataFrame:
        task_sql = _case_by_model(
            {
                model: f"{ids.start} + pmod(hash(id), {len(ids)})"
                for model, ids in tasks.items()
            }
        )
        assigned_df = derive_columns(
            seeded_df.filter(is_in("model", tasks)), task=f"int({task_sql})"
        )
        return pack_blocks(
            _repartition_by_task(assigned_df, tasks), self.specs, self.thresholds
        )

    def _with_pages(self, grown: DataFrame, pages_path: str) -> "Forests":
        """Append the new pages to ``pages_path`` and return a copy backed by all pages stored there."""
        grown.write.mode("append").parquet(pages_path)
        return replace(
            self, pages=grown.sparkSession.read.schema(PAGE_SCHEMA).parquet(pages_path)
        )

    def _level(
        self, blocks: DataFrame, tasks: Mapping[str, range], depth: int
    ) -> DataFrame:
        """Grow the pages at this depth from per-block node histograms, skipping pages that start a branch."""
        spark = blocks.sparkSession
        configs = self._growths()
        colocated_df = _send_to_blocks(
            self.pages.select(*_GROWTH_COLUMNS), blocks, tasks
        )
        sum_fn = partial(
            histograms.sum_block,
            depth=depth,
            growths=configs,
            branch_rows=_max_branch_rows(spark, depth),
        )
        roots = self._roots()
        num_reducers = min(
            get_parallelism(spark),
            sum(len(roots[model]) * len(ids) // 2 for model, ids in tasks.items()),
        )
        split_fn = partial(
            histograms.split_pages,
            growths=configs,
            task_rows=FOREST_TASK_ROWS.of(spark),
        )
        return self._by_page(
            colocated_df.mapInArrow(sum_fn, PARTIAL_SCHEMA), num_reducers
        ).mapInArrow(split_fn, PAGE_SCHEMA)

    def _branches(
        self, blocks: DataFrame, tasks: Mapping[str, range], rows: int
    ) -> DataFrame:
        """Grow all remaining pages from the rows that reach them. ``rows`` is the total row count across all trees."""
        spark = blocks.sparkSession
        configs = self._growths()
        colocated_df = _send_to_blocks(
            self.pages.select(*_GROWTH_COLUMNS), blocks, tasks
        )
        samples_df = colocated_df.mapInArrow(
            partial(branches.deal_block, growths=configs), BRANCH_SCHEMA
        )
        full_branches = rows / FOREST_TASK_ROWS.of(spark)
        cores = spark.sparkContext.defaultParallelism
        num_reducers = math.ceil(full_branches / _BRANCHES_PER_TASK / cores) * cores
        branch_df = self._by_page(
            samples_df,
            min(
                num_reducers,
                math.floor(full_branches) + sum(map(len, self._roots().values())),
            ),
        )
        return branch_df.mapInArrow(
            partial(branches.grow_branches, growths=configs), PAGE_SCHEMA
        )

    def _by_page(self, df: DataFrame, tasks: int) -> DataFrame:
        # Assign pages to partitions round-robin. Hash partitioning so few keys would cause skew and empty partitions.
        roots = self._roots()
        root_id_sql = {
            model: f"{ids.start} + first_tree DIV {self.trees_per_page[model]}"
            for model, ids in roots.items()
        }
        partitioned_df = df.repartitionById(
            tasks,
            expr(f"int(pmod({_case_by_model(root_id_sql)} + hash(path), {tasks}))"),
        )
        return partitioned_df.sortWithinPartitions(*PAGE_KEY)

    def _roots(self) -> dict[str, range]:
        """Return the range of root page IDs for each model."""
        sizes = self.trees_per_page.items()
        return _consecutive_ranges(
            {
                model: math.ceil(self.specs[model].params.trees / size)
                for model, size in sizes
            }
        )

    def _vote(self, examples: DataFrame, prunings: Sequence[Pruning]) -> DataFrame:
        spark = examples.sparkSession
        tasks = _assign_block_tasks(
            spark, _count_rows_per_model(examples, self.trees_per_page)
        )
        blocks = self._blocks(_with_seeds(examples, self.specs, target="0L"), tasks)
        pages_df = self.pages.filter(is_in("model", tasks)).select(*VOTING_COLUMNS)
        packed_df = pages_df.mapInArrow(
            partial(votes.pack_pages, prunings=prunings), CHAIN_SCHEMA
        )
        colocated_df = _send_to_blocks(packed_df, blocks, tasks)
        vote_kwargs = {
            "prunings": prunings,
            "growths": self._growths(),
            "task_rows": FOREST_TASK_ROWS.of(spark),
        }
        return colocated_df.mapInArrow(
            partial(votes.vote_block, **vote_kwargs), VOTE_SCHEMA
        ).selectExpr(
            "model",
            "id",
            "pruning",
            f"try_divide(total, trees) / {VALUE_SCALE} AS prediction",
            "int(oob_trees) AS oob_trees",
            f"try_divide(oob_total, oob_trees) / {VALUE_SCALE} AS oob_prediction",
        )

    def _growths(self) -> dict[str, TrainingConfig]:
        configs = {}
        for model, trees_per_page in self.trees_per_page.items():
            spec = self.specs[model]
            params = spec.params
            entries = feature_positions(spec)
            configs[model] = TrainingConfig(
                trees=params.trees,
                trees_per_page=min(trees_per_page, params.trees),
                max_depth=params.depth_limit,
                min_split=params.min_split,
                min_leaf=params.min_leaf,
                offered=params.offered(len(spec.features)),
                sample_share=params.sample_share,
                seed=params.seed,
                entries=entries,
                first_features=entries.searchsorted(range(entries[-1] + 1)),
                code_bits=code_bits(spec, self.thresholds[model]),
            )
        return configs


def _with_seeds(
    examples: DataFrame, specs: Mapping[str, ForestSpec], target: str
) -> DataFrame:
    seed_sql = _case_by_model(
        {model: spec.params.seed for model, spec in specs.items()}
    )
    columns = (
        "model",
        "id",
        "features",
        f"xxhash64(bigint({seed_sql}), id) AS row_seed",
        f"{target} AS target",
    )
    return examples.filter(is_in("model", specs)).selectExpr(*columns)


def _count_rows_per_model(examples: DataFrame, models: Iterable[str]) -> dict[str, int]:
    """Count the examples for each of the given models, omitting models with none."""
    return dict(
        sorted(
            examples.filter(is_in("model", models)).groupBy("model").count().collect()
        )
    )


def _max_branch_rows(spark: SparkSession, depth: int) -> int:
    """Return the maximum row count at which a page at this depth starts a branch."""
    return 0 if depth < _ALWAYS_SUMMED_LEVELS else FOREST_TASK_ROWS.of(spark)


def _next_level_rows(condition: str) -> Column:
    """Sum the row counts of the next-level pages whose row count satisfies ``condition``."""
    return expr(
        " + ".join(
            f"sum(if(rows_below[{side}] {condition}, rows_below[{side}], 0))"
            for side in (0, 1)
        )
    )


def _deterministic_sum(value: str) -> str:
    """Build SQL that sums doubles as fixed-point integer digits, which is much faster than summing decimals."""
    scaled = [f"rint({value} * {1 / unit}D)" for unit in _DIGIT_UNITS]
    digits = [
        *(f"{low} - {high} * {2**32}D" for low, high in pairwise(scaled)),
        scaled[-1],
    ]
    terms = (
        f"sum(bigint({digit})) * {unit}D"
        for digit, unit in zip(digits, _DIGIT_UNITS, strict=True)
    )
    return f"({' + '.join(terms)})"


def _assign_block_tasks(
    spark: SparkSession, rows: Mapping[str, int]
) -> dict[str, range]:
    """Assign each model a range of task IDs: at least two, and enough to keep its blocks within the row limit.

    Cores that would be idle in the last wave of tasks are assigned one at a time to the model with the largest blocks.
    """
    max_block_rows = _BLOCK_FACTOR * FOREST_TASK_ROWS.of(spark)
    num_blocks = {
        model: max(math.ceil(size / max_block_rows), 2) for model, size in rows.items()
    }
    for _ in range(-sum(num_blocks.values()) % spark.sparkContext.defaultParallelism):
        if splittable := [
            model
            for model, size in rows.items()
            if num_blocks[model] < math.isqrt(size // _MIN_BLOCK_ROWS)
        ]:
            num_blocks[
                max(splittable, key=lambda model: rows[model] / num_blocks[model])
            ] += 1
    return _consecutive_ranges(num_blocks)


def _send_to_blocks(
    grown: DataFrame, blocks: DataFrame, tasks: Mapping[str, range]
) -> DataFrame:
    """Replicate pages so each partition holds a block followed by its model's pages, ordered by tree, then depth-first."""
    task_ids_sql = _case_by_model(
        {
            model: f"sequence({ids.start}, {ids.stop - 1})"
            for model, ids in tasks.items()
        }
    )
    replicated_df = derive_columns(
        grown, task=f"explode(cast({task_ids_sql} AS array<int>))"
    )
    colocated_df = _repartition_by_task(
        blocks.unionByName(replicated_df, allowMissingColumns=True), tasks
    )
    return colocated_df.sortWithinPartitions("first_tree", "path")


def _repartition_by_task(df: DataFrame, tasks: Mapping[str, range]) -> DataFrame:
    return df.repartitionById(max(sum(map(len, tasks.values())), 1), "task")


def _consecutive_ranges(sizes: Mapping[str, int]) -> dict[str, range]:
    ends = accumulate(sizes.values())
    return {
        model: range(end - size, end)
        for (model, size), end in zip(sizes.items(), ends, strict=True)
    }


def _case_by_model(values: Mapping[str, str | int]) -> str:
    return case_when(
        (f"model = {literal(model)}", value) for model, value in values.items()
    )
