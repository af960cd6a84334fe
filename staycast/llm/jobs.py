"""Corpus processing jobs. Each applies one operator to an entire input table and returns the full result.

The input directory contains ``<table>.parquet`` for ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2

from staycast.llm import search, sharding, toxicity
from staycast.llm.html_text import with_visible_text
from staycast.llm.mixing import mix_sources
from staycast.llm.packing import MAX_TOKENS, assemble_sequences, pack_chunks
from staycast.llm.quality import QualityClassifier, fit_quality_classifier
from staycast.llm.simhash import simhash_groups
from staycast.llm.sites import Site, rate_quality
from staycast.llm.texts import to_utf8_bytes
from staycast.llm.tokens import tokenize_into_chunks
from staycast.llm.toxicity import ToxicityModel, fit_toxicity_model
from staycast.llm.vectors import embedding_groups
from staycast.llm.warc import Archive, resolve_revisits
from staycast.sources.scratch import new_scratch_path, stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

_CHUNK_KEY = ("doc_id", "piece", "ids_crc32")

# Each task holds several text batches off-heap, where executor memory is limited.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Also lower the session's Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "16m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC bundles, then read them back and return each page's record metadata.

    ``payload_bytes`` and ``payload_digest`` describe the payload as read. Revisit records take them from the original
    response, whose page is ``refers_to``. Without ``output_dir``, the archive is written to a new scratch directory.
    """
    archive = Archive.write(
        read_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "archive"),
    )
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = stage(archive.records().withColumns(payload_stats).drop("payload", "url"))
    return resolve_revisits(records, tuple(payload_stats)).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's ``title`` and visible ``text``, preserving paragraph, list and table layout."""
    return with_visible_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its text, its source and its language section of that source. See ``rate_quality``."""
    return rate_quality(
        read_table(spark, data_dir, "documents"),
        fit_quality(spark, data_dir),
        document_site(),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    score = fit_toxicity(spark, data_dir).score().alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash ``fingerprint`` and the smallest id among its near duplicates."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group within its label. See ``embedding_groups``."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = stage(search.quantize(read_table(spark, data_dir, "embeddings")))
    return search.top_k(
        vectors.filter(col("id") % query_every == 0), vectors, k
    ).withColumnRenamed("id", "vec_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a corpus-sized mix. See ``MixPlan.usage``."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), source_weight()
    ).usage()


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    shards: int = SHARDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each document's ``shard`` and ``slot``, and the ``grown_shard`` it would map to with one more shard.

    ``size`` is the byte size of the text plus the id, and ``text_crc32`` is the text's checksum, treating null as
    empty. ``law`` names the sharding strategy: the shard depends only on the key. If ``output_dir`` is given, it must
    be a new directory, and the shards are also written there.
    """
    documents = read_table(spark, data_dir, "documents")
    if output_dir:
        sharding.write_shards(documents, "doc_id", shards, output_dir)
    stats = {
        "size": length(to_utf8_bytes("text")).cast("long") + 8,
        "text_crc32": crc32(to_utf8_bytes("text")),
    }
    stats_df = documents.withColumns(stats).select("doc_id", *stats)
    grown_shard = sharding.shard_of("doc_id", shards + 1).alias("grown_shard")
    assigned_df = sharding.assign_slots(
        stats_df, "doc_id", shards, tie_breakers=tuple(stats)
    )
    return assigned_df.select(
        "doc_id", *stats, lit("key").alias("law"), "shard", "slot", grown_shard
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences. See ``build_packing_manifest``."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document chunk with its token id checksum, its sequence and its offset in that sequence.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    chunks = _tokenize_with_checksums(documents, tokenizer_dir).drop("ids")
    return pack_chunks(chunks, MAX_TOKENS, _CHUNK_KEY).select(
        *chunks.columns, "sequence_id", "offset"
    )


def build_packed_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences listed by ``build_packing_manifest``, with their token ids. See ``assemble_sequences``."""
    return assemble_sequences(
        pack_chunks(
            _tokenize_with_checksums(documents, tokenizer_dir), MAX_TOKENS, _CHUNK_KEY
        )
    )


def fit_quality(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set. Documents with a null id are never held out."""
    return (crc32(to_utf8_bytes("doc_id")) % 4) == 2


def document_site() -> Site:
    """Build a ``Site`` with the source as host and the language as path, since documents have no URL."""
    return Site(col("source"), col("lang"))


def source_weight() -> Column:
    return lit(list(SOURCE_WEIGHTS))[col("source_rank") % len(SOURCE_WEIGHTS)]


def _tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None
) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_chunks(documents, tokenizer_path, MAX_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
