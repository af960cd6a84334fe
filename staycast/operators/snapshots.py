"""Point-in-time snapshots of a stay at each midnight it spans, using only data recorded by then.

An event first appears in the next midnight's snapshot. Events are counted map-side per stay and snapshot day, before
any shuffle, and then accumulated into running totals. A stay's row count is therefore bounded by the number of days,
regardless of event volume.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_date

from staycast.functions.durations import STAY_TIMES, hours_between
from staycast.functions.sql import derive_columns, exprs
from staycast.functions.text import parse_timestamp
from staycast.operators.events import is_given

SNAPSHOT_COUNTS = (
    "medications_ordered",
    "medications_given",
    "recent_medications",
    "procedure_count",
)


def build_daily_snapshots(
    stays: DataFrame, emar: DataFrame, procedures: DataFrame, service: DataFrame
) -> DataFrame:
    """Return one row per stay and ``snapshot_time``, a midnight strictly between admission and discharge.

    Each row has the elapsed and remaining hours, the ``SNAPSHOT_COUNTS`` and the ``current_service``. Medication events
    count from their ``storetime`` and are recent for one day. Pre-admission events are included; events with a missing
    or unparseable timestamp are excluded. Ties on transfer time are broken by the greatest service name.
    """
    stay_ranges = stays.selectExpr(
        "admission_id",
        *STAY_TIMES,
        "unix_date(date(admission_time)) + 1 AS first_day",
        "unix_date(date(discharge_time - INTERVAL '0.000001' SECOND)) AS last_day",
    ).filter("first_day <= last_day")
    first_days = stay_ranges.selectExpr("admission_id", "first_day AS day")
    changes = (
        _aggregate_daily_changes(emar, procedures, service, first_days)
        .join(stay_ranges, "admission_id")
        .filter("day <= last_day")
    )

    stay_window = "PARTITION BY admission_id ORDER BY day"
    cumulative_window = f"OVER ({stay_window} ROWS UNBOUNDED PRECEDING)"
    states = derive_columns(
        changes,
        medications_ordered=f"sum(ordered) {cumulative_window}",
        medications_given=f"sum(given) {cumulative_window}",
        procedure_count=f"sum(performed) {cumulative_window}",
        current_service=f"(max(transfer) {cumulative_window}).current_service",
        holds_until=f"coalesce(lead(day) OVER ({stay_window}) - 1, last_day)",
    ).filter("day >= first_day")
    snapshots = derive_columns(
        states.selectExpr("*", "explode(sequence(day, holds_until)) AS midnight"),
        snapshot_time="cast(date_from_unix_date(midnight) AS timestamp_ntz)",
        recent_medications="if(midnight = day, ordered, 0)",
    )
    return snapshots.select(
        "admission_id",
        "snapshot_time",
        hours_between("admission_time", "snapshot_time").alias("elapsed_hours"),
        *SNAPSHOT_COUNTS,
        "current_service",
        hours_between("snapshot_time", "discharge_time").alias("remaining_hours"),
    )


def _aggregate_daily_changes(
    emar: DataFrame, procedures: DataFrame, service: DataFrame, first_days: DataFrame
) -> DataFrame:
    """Aggregate events by stay and the snapshot ``day`` they first appear on, always including the ``first_days``."""
    transfer_time = parse_timestamp(col("transfertime")).alias("time")
    event_dfs = (
        first_days,
        emar.select(
            "admission_id",
            _next_day(col("storetime")),
            expr("1 AS ordered"),
            is_given().alias("given"),
        ),
        procedures.select(
            "admission_id",
            _next_day(parse_timestamp(col("chartdate"))),
            lit(1).alias("performed"),
        ),
    )
    count_aggs = exprs(
        "count(ordered) AS ordered",
        "count_if(given) AS given",
        "count(performed) AS performed",
    )
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs)
    # Aggregate transfers separately so the high-volume medication events use a hash aggregate, not a sort aggregate.
    latest_transfer = F.max(struct(transfer_time, "current_service")).alias("transfer")
    transfers = service.groupBy("admission_id", _next_day(transfer_time)).agg(
        latest_transfer
    )
    keys = ["admission_id", "day"]
    daily_counts = events.groupBy(*keys).agg(*count_aggs)
    return (
        daily_counts.dropna(subset=keys)
        .join(transfers.dropna(subset=keys), keys, "full")
        .fillna(0)
    )


def _next_day(timestamp: Column) -> Column:
    return (unix_date(timestamp.cast("date")) + 1).alias("day")
