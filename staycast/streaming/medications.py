"""Structured Streaming jobs for medication events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staycast.functions.durations import MICROS_PER_MINUTE
from staycast.functions.sql import exprs
from staycast.operators import events
from staycast.operators.delivery import validate_lines, parse_valid_rows, rejected_lines
from staycast.session import run_together
from staycast.sources.records import read_table_stream
from staycast.sources.schemas import EMAR, IMPORT_LINE
from staycast.sources.store import TableStore
from staycast.streaming.sinks import append_stream, upsert_stream


def stream_load_medication_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest delivered medication lines as a stream.

    Valid lines are appended to a typed ``emar`` table and invalid lines to ``rejected_lines``, using the same
    validation rules as the batch load. Each line is written exactly once, to one of the two tables.
    """
    store = TableStore(spark, output_dir)
    lines_df = read_table_stream(spark, data_dir, IMPORT_LINE, files_per_batch)
    validated_df = validate_lines(lines_df.filter(f"target_table = '{EMAR.name}'"))
    streams = {
        EMAR.name: parse_valid_rows(validated_df, EMAR),
        "rejected_lines": rejected_lines(validated_df),
    }
    append_jobs = {
        name: partial(append_stream, stream_df, store, name)
        for name, stream_df in streams.items()
    }
    return run_together(spark, append_jobs)[EMAR.name]


def stream_medication_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the medication features of ongoing stays.

    Returns one row per stay with its counts, total delay, total duration and latest event. Each micro-batch
    upserts only the affected stays.
    """
    totals_df = events.aggregate_medication_totals(
        read_table_stream(spark, data_dir, EMAR, files_per_batch)
    )
    features_df = totals_df.drop(
        "medication_delays_seconds", "medication_duration_seconds"
    )
    return upsert_stream(
        features_df,
        TableStore(spark, output_dir),
        "medication_totals",
        ["admission_id"],
    )


def stream_daily_medication_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate daily metrics for monitoring delayed or incorrectly recorded doses.

    Returns one row per chart date with the mean delay and counts of total, given, delayed and early-stored
    events. A late-arriving event updates the row for its chart date.
    """
    agg_exprs = exprs(
        "count(*) AS events",
        "count_if(given) AS given_events",
        "count_if(delay > 0) AS delayed_events",
        "count_if(recording < 0) AS stored_early",
        f"avg(delay) / {MICROS_PER_MINUTE} AS mean_delay_minutes",
    )
    daily_df = (
        events.enrich_medication_events(
            read_table_stream(spark, data_dir, EMAR, files_per_batch)
        )
        .filter("chart_time IS NOT NULL")
        .groupBy(expr("date(chart_time) AS chart_date"))
        .agg(*agg_exprs)
    )
    return upsert_stream(
        daily_df,
        TableStore(spark, output_dir),
        "daily_medication_delays",
        ["chart_date"],
    )
