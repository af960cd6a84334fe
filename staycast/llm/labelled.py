"""Build a bounded sample of labelled documents for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64

from staycast.llm.texts import shingle_hashes, to_utf8_bytes
from staycast.sources.scratch import stage

SAMPLE_ROWS = 20_000

_SHINGLE_WORDS = 5


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, rows: int, seed: int
) -> DataFrame:
    """Sample up to ``rows`` documents by id hash, returning ``doc_id``, ``text`` as bytes, and ``label``.

    Labels other than 0 and 1, and labels with null or unknown ids, are ignored. Rows are deduplicated by id, keeping
    the maximum label and the maximum text. The sample is materialized and does not depend on input partitioning.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sampled_df = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        broadcast(stage(sampled_df)), "doc_id"
    )
    return stage(texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")))


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep roughly one text per near-duplicate group, so that duplicates do not count as independent examples.

    Near duplicates almost always share their minimum or maximum shingle hash.
    """

    @arrow_udf("array<long>")
    def min_max_hashes_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_min_max_hashes(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    deduped_df = sample.select(
        "doc_id", "label", min_max_hashes_udf("text").alias("ends")
    )
    for i in (0, 1):
        deduped_df = (
            deduped_df.groupBy("label", col("ends")[i])
            .agg(F.min(struct("*")).alias("first"))
            .select("first.*")
        )
    return sample.join(broadcast(stage(deduped_df.select("doc_id"))), "doc_id")


def _min_max_hashes(text: bytes) -> list[int]:
    signed_hashes = (
        hashes.view("<i8") for hashes in shingle_hashes(text, _SHINGLE_WORDS)
    )
    extrema = [
        int(value) for hashes in signed_hashes for value in (hashes.min(), hashes.max())
    ] or [0]
    return [min(extrema), max(extrema)]
