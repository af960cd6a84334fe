"""Hospital bed occupancy.

Each stay becomes +1 at admission and -1 at discharge. These deltas are aggregated per day or timestamp and
then cumulatively summed, which avoids self-joining stays or exploding them over their duration. Inputs must
be completed stays. The unpartitioned windows run over one row per day, so the date range bounds their size.
"""

from pyspark.sql import DataFrame

from staycast.functions.durations import MICROS_PER_HOUR, micros_between
from staycast.functions.sql import derive_columns, exprs
from staycast.operators.skew import lookup_join

CONGESTION_COLUMNS = ("occupied_beds", "recent_admissions")


def daily_census(stays: DataFrame) -> DataFrame:
    """Compute admissions, discharges, beds occupied at midnight and bed hours for every day of the period."""
    agg_exprs = exprs(
        "count_if(change > 0) AS admissions",
        "count_if(change < 0) AS discharges",
        f"sum(-change * time_of_day) / {MICROS_PER_HOUR} AS partial_hours",
    )
    event_days = (
        stays.selectExpr(
            "stack(2, admission_time, 1, discharge_time, -1) AS (time, change)"
        )
        .selectExpr("*", "date(time) AS day")
        .withColumn("time_of_day", micros_between("cast(day AS timestamp_ntz)", "time"))
        .groupBy("day")
        .agg(*agg_exprs)
    )
    date_ranges = derive_columns(
        event_days,
        occupied_at_end="sum(admissions - discharges) OVER (ORDER BY day)",
        quiet_until="coalesce(date_sub(lead(day) OVER (ORDER BY day), 1), day)",
    )
    return derive_columns(
        date_ranges, census_date="explode(sequence(day, quiet_until))"
    ).selectExpr(
        "census_date",
        "if(census_date = day, admissions, 0) AS admissions",
        "if(census_date = day, discharges, 0) AS discharges",
        "occupied_at_end",
        "24 * occupied_at_end + if(census_date = day, partial_hours, 0) AS bed_hours",
    )


def congestion_at_admission(stays: DataFrame, recent_hours: int = 24) -> DataFrame:
    """Compute ``occupied_beds`` and ``recent_admissions`` at each stay's admission, excluding the stay itself.

    The running total at a timestamp is the total at the start of its day plus that day's cumulative deltas.
    """
    deltas = stays.selectExpr(f"""stack(3,
            admission_time, 1, 1,
            discharge_time, -1, 0,
            admission_time + INTERVAL '{recent_hours:d}' HOUR, 0, -1
        ) AS (time, beds, recent)""").selectExpr("*", "date(time) AS day")
    agg_exprs = exprs("sum(beds) AS beds", "sum(recent) AS recent")
    daily_deltas, timestamp_deltas = (
        deltas.groupBy(*keys).agg(*agg_exprs) for keys in (["day"], ["day", "time"])
    )
    day_start_totals = daily_deltas.selectExpr(
        "day",
        "sum(beds) OVER (ORDER BY day) - beds AS beds_before",
        "sum(recent) OVER (ORDER BY day) - recent AS recent_before",
    )
    intraday_window = "OVER (PARTITION BY day ORDER BY time ROWS UNBOUNDED PRECEDING)"
    running_totals = timestamp_deltas.join(day_start_totals, "day").selectExpr(
        "time AS admission_time",
        f"beds_before + sum(beds) {intraday_window} AS beds",
        f"recent_before + sum(recent) {intraday_window} AS recent",
    )
    return lookup_join(stays, running_totals, "admission_time", "inner").selectExpr(
        "admission_id",
        "beds - int(discharge_time > admission_time) AS occupied_beds",
        "recent - 1 AS recent_admissions",
    )
