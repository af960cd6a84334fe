import os

import pytest
from pyspark.sql import SparkSession

from staycast.llm.components import MAX_CONTRACTION_EDGES
from staycast.llm.hot_groups import BROADCAST_ROWS
from staycast.llm.jobs import TOKENIZER_FILE
from staycast.llm.tiles import TILE_ROWS
from tests.support import new_session_with_conf


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session that forces large-scale behavior: no broadcast joins, tiled buckets and small edge batches."""
    limits_conf = {
        BROADCAST_ROWS.setting: 0,
        TILE_ROWS.setting: 16,
        MAX_CONTRACTION_EDGES.setting: 40,
    }
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    return new_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **limits_conf, **arrow_conf}
    )


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
