"""Per-task workload limits, exposed as Spark settings so that they can be tuned for each cluster."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Row count above which order-dependent calculations split a hot key across several tasks.
HOT_KEY_ROWS = IntSetting("spark.staycast.hotKeyRows", 50_000)

# Maximum rows per branch of a deep forest. Blocks allow four times as many. About 200 MB of arrays per task.
FOREST_TASK_ROWS = IntSetting("spark.staycast.forestTaskRows", 100_000)

# Maximum number of category values in an encoding, which is shipped with every query that uses it.
CATEGORY_VALUES = IntSetting("spark.staycast.categoryValues", 1_000_000)

# Maximum number of indicator columns in a stored table. The models do not need these columns.
INDICATOR_COLUMNS = IntSetting("spark.staycast.indicatorColumns", 10_000)

# Maximum number of stay or patient IDs to broadcast for filtering scans (about 60 MB in memory).
BROADCAST_STAYS = IntSetting("spark.staycast.broadcastStays", 1_000_000)

# CSV files larger than this are split across tasks, provided they have no multiline records.
CSV_SPLIT_THRESHOLD_BYTES = IntSetting("spark.staycast.wholeCsvBytes", 256 * 2**20)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
