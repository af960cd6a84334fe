"""Medication co-occurrence and features for *regimens*, the sets of medications administered during each stay."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, explode, expr, isnull, when

from staycast.functions.sql import derive_columns, exprs, is_in
from staycast.operators.events import is_given
from staycast.operators.skew import lookup_join
from staycast.operators.splitting import assign_fold
from staycast.session import run_together
from staycast.sources.scratch import stage
from staycast.sources.small import materialize_bounded

# Regimens with more medications than this are split into slices to distribute pair generation across tasks.
SLICE_SIZE = 128

REGIMEN_FEATURES = (
    "regimen_size",
    *(
        f"{stat}_{item}_effect"
        for item in ("medication", "pair")
        for stat in ("least", "mean", "greatest")
    ),
)

_FOLDS = 5

# Smoothing weight: each effect is shrunk toward zero as if it included this many extra stays of average length.
_PRIOR_STAYS = 5


def get_administered_medications(stays: DataFrame, emar: DataFrame) -> DataFrame:
    """Return one row per stay and administered medication, with its ``doses`` count and the stay's columns."""
    return (
        emar.filter(is_given())
        .filter("medication IS NOT NULL")
        .groupBy("admission_id", "medication")
        .agg(expr("count(*) AS doses"))
        .join(stays, "admission_id")
    )


def find_frequent_medication_pairs(
    administered: DataFrame, min_stays: int = 3, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Find all medication pairs that co-occur in at least ``min_stays`` stays, with exact counts.

    ``administered`` has one row per ``admission_id`` and ``medication``, with the stay's ``hours``. It is read
    several times and should be materialized. Each result row has the pair sorted by name, its ``stays`` count,
    their ``mean_hours`` and the pair's ``lift``.

    Three optimizations keep the cost close to the output size. Medications below the minimum support are pruned
    first. The ``min_stays - 1`` largest regimens, such as a standing account with every drug, generate no candidate
    pairs: a frequent pair must also occur in another regimen, so they only add to existing candidates' counts.
    Finally, pairs are aggregated map-side, so only counts per distinct pair are shuffled.
    """
    frequent = (
        administered.groupBy("medication")
        .agg(expr("count(*) AS support"))
        .filter(f"support >= {min_stays}")
    )
    staging_jobs = {
        "drugs": partial(
            stage, derive_columns(frequent, drug="monotonically_increasing_id()")
        ),
        "sizes": partial(
            stage, administered.groupBy("admission_id").agg(expr("count(*) AS size"))
        ),
    }
    drugs, sizes = run_together(administered.sparkSession, staging_jobs).values()
    items = administered.join(drugs, "medication").selectExpr(
        "admission_id", "hours", "drug"
    )

    largest_regimens = sizes.orderBy(desc("size"), "admission_id").take(min_stays)
    is_largest = is_in(
        "admission_id", (row.admission_id for row in largest_regimens[: min_stays - 1])
    )
    items_to_pair = derive_columns(items.filter(f"NOT {is_largest}"), slices="1")
    if largest_regimens and largest_regimens[-1]["size"] > slice_size:
        items_to_pair = derive_columns(
            lookup_join(items_to_pair, sizes, "admission_id"),
            slices=f"ceil(size / {slice_size})",
        )
    counts = _add_large_regimen_counts(
        _count_pairs(_build_slice_pairs(items_to_pair)), items.filter(is_largest)
    )
    counts = counts.filter(f"stays >= {min_stays}")

    for side in ("a", "b"):
        counts = counts.join(
            drugs.toDF(*(f"{name}_{side}" for name in drugs.columns)), f"drug_{side}"
        )
    return counts.withColumn(
        "regimens", sizes.selectExpr("count(*)").scalar()
    ).selectExpr(
        "least(medication_a, medication_b) AS medication_a",
        "greatest(medication_a, medication_b) AS medication_b",
        "stays",
        "total_hours / stays AS mean_hours",
        "stays / support_a * regimens / support_b AS lift",
    )


def with_regimen_features(
    stays: DataFrame,
    administered: DataFrame,
    min_stays: int = 3,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the ``REGIMEN_FEATURES`` as the array column ``regimen``, all zeros for stays with no medications.

    Each medication, and each pair in at least ``min_stays`` stays, is target-encoded as an *effect*: how much longer
    than average its stays were, shrunk toward zero for small counts. The features summarize the effects of all of a
    stay's medications and pairs, so rare ones contribute without needing their own columns.

    ``administered`` should be materialized, with one row per ``admission_id`` and ``medication``. Its decimal ``hours``
    column is null for stays outside the training set. Training stays use out-of-fold effects to prevent target
    leakage.
    """
    sizes = stage(administered.groupBy("admission_id").agg(expr("count(*) AS size")))
    drugs = administered.selectExpr(
        "admission_id", "hours", "xxhash64(medication) AS drug"
    )
    sliced = derive_columns(
        lookup_join(drugs, sizes, "admission_id"), slices=f"ceil(size / {slice_size})"
    )
    pairs = _generate_drug_pairs(_build_slice_pairs(sliced)).selectExpr(
        "admission_id", "hours", "xxhash64(drug_a, drug_b) AS item"
    )

    summaries = {
        "drugs": _aggregate_item_effects(drugs.withColumnRenamed("drug", "item"), 1),
        "pairs": _aggregate_item_effects(pairs, min_stays),
    }
    enriched = stays.join(sizes, "admission_id", "left")
    for name, summary in summaries.items():
        enriched = enriched.join(
            summary.toDF("admission_id", name), "admission_id", "left"
        )
    feature_arrays = [
        "array(coalesce(size, 0))",
        *(f"coalesce({name}, array(0, 0, 0))" for name in summaries),
    ]
    return enriched.selectExpr(
        *stays.columns,
        f"cast(concat({', '.join(feature_arrays)}) AS array<float>) AS regimen",
    )


def _aggregate_item_effects(items: DataFrame, min_stays: int) -> DataFrame:
    """Return each stay's min, mean and max effect over items with at least ``min_stays`` out-of-fold stays."""
    with_folds = items.withColumn(
        "fold",
        when(isnull("hours"), _FOLDS).otherwise(assign_fold("admission_id", _FOLDS)),
    )
    total_aggs = exprs("count(*) AS stays", "sum(hours) AS hours")
    fold_totals = stage(
        with_folds.filter("hours IS NOT NULL").groupBy("item", "fold").agg(*total_aggs)
    )

    # Replicate each fold's totals to every other fold, including the extra fold for non-training stays.
    out_of_fold = fold_totals.withColumn(
        "fold", explode(expr(f"array_remove(sequence(0, {_FOLDS}), fold)"))
    )
    means = out_of_fold.groupBy("fold").agg(
        expr("double(sum(hours)) / sum(stays) AS usual")
    )
    baselines = materialize_bounded(means, _FOLDS + 1, "folds")
    effect_sql = f"(double(sum(hours)) - sum(stays) * usual) / (sum(stays) + {_PRIOR_STAYS}) AS effect"
    effects = (
        out_of_fold.join(broadcast(baselines), "fold")
        .groupBy(expr("struct(item, fold) AS key"), "usual")
        .agg(*exprs("sum(stays) AS stays", effect_sql))
        .filter(f"stays >= {min_stays}")
        .select("key", "effect")
    )
    stay_effects = lookup_join(
        with_folds.selectExpr("admission_id", "struct(item, fold) AS key"),
        effects,
        "key",
        "inner",
    )
    mean_sql = "double(avg(cast(effect AS decimal(18, 6))))"
    return stay_effects.groupBy("admission_id").agg(
        expr(f"array(min(effect), {mean_sql}, max(effect))")
    )


def _build_slice_pairs(items: DataFrame) -> DataFrame:
    """Return one row per regimen and slice pair (``low``, ``high``), with the drugs in each slice."""
    partner_sql = "explode(sequence(0, slices - 1)) AS partner"
    sliced = items.selectExpr("*", "pmod(xxhash64(drug), slices) AS slice", partner_sql)
    group_keys = exprs(
        "admission_id",
        "hours",
        "least(slice, partner) AS low",
        "greatest(slice, partner) AS high",
    )
    drug_list_aggs = exprs(
        "collect_list(drug) FILTER (WHERE slice <= partner) AS low_drugs",
        "collect_list(drug) FILTER (WHERE slice > partner) AS high_drugs",
    )
    return sliced.groupBy(*group_keys).agg(*drug_list_aggs)


def _generate_drug_pairs(slice_pairs: DataFrame) -> DataFrame:
    """Generate each regimen's drug pairs, both within and across slices."""
    partner_drugs = (
        "if(low < high, high_drugs, slice(low_drugs, position + 2, size(low_drugs)))"
    )
    return (
        slice_pairs.selectExpr("*", "posexplode(low_drugs) AS (position, one)")
        .selectExpr(
            "admission_id", "hours", "one", f"explode({partner_drugs}) AS other"
        )
        .selectExpr(
            "admission_id",
            "hours",
            "least(one, other) AS drug_a",
            "greatest(one, other) AS drug_b",
        )
    )


def _count_pairs(slice_pairs: DataFrame) -> DataFrame:
    return (
        _generate_drug_pairs(slice_pairs)
        .groupBy("drug_a", "drug_b")
        .agg(*exprs("count(*) AS stays", "sum(hours) AS total_hours"))
    )


def _add_large_regimen_counts(
    counts: DataFrame, large_regimen_items: DataFrame
) -> DataFrame:
    """Update each pair's stay count and total hours with the largest regimens that contain both drugs."""
    stays_by_drug = large_regimen_items.groupBy("drug").agg(
        expr("collect_list(struct(admission_id, hours))")
    )
    for side in ("a", "b"):
        counts = counts.join(
            stays_by_drug.toDF(f"drug_{side}", f"holders_{side}"),
            f"drug_{side}",
            "left",
        )
    return derive_columns(
        counts, shared="coalesce(array_intersect(holders_a, holders_b), array())"
    ).selectExpr(
        "drug_a",
        "drug_b",
        "stays + size(shared) AS stays",
        "aggregate(shared, total_hours, (total, stay) -> total + stay.hours) AS total_hours",
    )
