"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the input directory, which holds the labelled documents
used to train the classifiers. Every stage except the last returns the ``documents`` columns and drops any others.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from staycast.cli import JobCli
from staycast.llm import jobs
from staycast.llm.jobs import DOCUMENT_COLUMNS
from staycast.llm.mixing import mix_sources
from staycast.llm.simhash import drop_near_duplicates
from staycast.llm.sites import drop_low_quality
from staycast.sources.records import compute_files_fingerprint
from staycast.sources.store import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or contain no words. Duplicates are kept."""
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS),
        jobs.fit_quality(spark, sf_dir),
        jobs.document_site(),
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Duplicates are kept, and null text is scored as an empty string."""
    return jobs.fit_toxicity(spark, sf_dir).drop_toxic(docs.select(*DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id. Texts without words are one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights. A null source is one of them, and texts without words go.

    A document appears under its own id once for each pass that takes it, cut to the words that the pass takes.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        mix_sources(docs, jobs.source_weight())
        .documents(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences. Null text is treated as empty."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents and return the packing manifest.

    Each stage's output is written as Parquet and read back by the next. If ``output_dir`` is set, outputs are saved
    there as tables named after their stages, and reruns skip completed stages unless the documents or labels changed.
    """
    return _run_stages(STAGES, spark, sf_dir, output_dir)


def training_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the packed sequences with their token ids. Shares the stage outputs in ``output_dir`` with ``run``."""
    return jobs.build_packed_sequences(
        _run_stages(STAGES[:-1], spark, sf_dir, output_dir)
    )


def _run_stages(
    stages: list[tuple[str, Callable]],
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None,
) -> DataFrame:
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")]
    store = TableStore(
        spark,
        output_dir,
        compute_files_fingerprint(spark, input_paths) if output_dir else None,
    )
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage_fn in stages:
        docs = store.ensure(name, partial(stage_fn, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    JobCli(
        "corpus_pipeline.py",
        __doc__.splitlines()[0],
        {"run": run, "sequences": training_sequences},
    ).run()
