"""Store web pages as WARC records in seekable Zstandard bundles, with an index for random access.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet table ``index`` that maps each ``record_id`` to its
``bundle``, ``frame``, and ``offset`` and ``length`` within the decompressed frame.

Tasks write bundles directly, using file names unique to each attempt, and Spark commits the index rows of one attempt
per task. Readers only open bundles listed in the index, so orphaned files from a lost executor are never read.
The folder must be on a file system that PyArrow can open: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.llm.hot_groups import salted_join, with_group_min
from staycast.llm.seekable import SeekableReader, SeekableWriter
from staycast.llm.texts import to_utf8_bytes
from staycast.llm.warc_records import (
    RECORD_SCHEMA,
    build_info_record,
    build_page_record,
    parse_pages,
)
from staycast.settings import get_parallelism
from staycast.sources.folders import Folder
from staycast.sources.scratch import stage

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 2**18
BUNDLE_BYTES = 2**30

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

# A full scan assigns a bundle's frames to tasks in runs of this many consecutive frames.
_FRAMES_PER_RUN = 32

_ROWS_AT_ONCE = 128


@dataclass(frozen=True)
class Archive:
    """A WARC archive stored in ``folder``. Records are read as rows of ``RECORD_SCHEMA``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> "Archive":
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a folder with no existing archive.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
        are deduplicated: the page with the smallest id (nulls last) becomes the response and the rest become revisit
        records. Record ids are deterministic, so duplicate rows produce identical records. URLs are percent-encoded,
        and empty URLs are treated as null. Other columns are ignored. Empty input produces an empty archive.
        """
        archive = cls(pages.sparkSession, folder)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        limits = {"frame_bytes": frame_bytes, "bundle_bytes": bundle_bytes}
        write_fn = partial(
            _write_bundles, uri=archive._bundles_uri, date=date, **limits
        )
        _map_rows(
            _with_originals(pages, min_revisit_bytes), write_fn, _INDEX_SCHEMA
        ).write.parquet(f"{folder}/index")
        return archive

    @property
    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self) -> DataFrame:
        """Read all records. Each bundle's frames are located through its seek table and distributed across tasks."""
        runs = self.index.selectExpr(
            "bundle", f"frame - frame % {_FRAMES_PER_RUN} AS frame"
        ).distinct()
        return self._read(runs, _scan_runs)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``. Only the frames that contain them are read, once each."""
        locations = self.index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
        return self._read(locations, _fetch_records)

    def _read(
        self, places: DataFrame, read_fn: Callable[..., Iterator[dict]]
    ) -> DataFrame:
        # Location rows are tiny but each triggers a large read, so the partition count must not depend on their size.
        run_key = F.hash("bundle", expr(f"frame DIV {_FRAMES_PER_RUN}"))
        partitioned = places.repartition(
            get_parallelism(self.spark), run_key
        ).sortWithinPartitions("bundle", "frame")
        return _map_rows(
            partitioned, partial(read_fn, uri=self._bundles_uri), RECORD_SCHEMA
        )

    @property
    def _bundles_uri(self) -> str:
        return Folder(self.spark, self.folder).child("bundles").uri


def resolve_revisits(
    records: DataFrame, inherited_cols: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its response, and add the response's ``page_id`` as ``refers_to``.

    These columns are null if the response is missing from ``records``. The input is scanned several times.
    """
    responses = records.where("record_type = 'response'")
    lookup = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *inherited_cols
    )
    revisits = records.where("record_type = 'revisit'").drop(*inherited_cols)
    resolved = salted_join(
        revisits,
        lookup.dropDuplicates(["refers_to_id"]),
        ["refers_to_id"],
        spread_by="record_id",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Prepare pages for writing. Revisits are detected by digest only and reference their response in ``original``."""
    # Derive a version 8 UUID from a hash of the record's content.
    row_hash = "sha2(to_json(struct(page_id, url, digest)), 256)"
    record_id = f"regexp_replace({row_hash}, '^(.{{8}})(.{{4}})(...)(...)(.{{12}}).*', 'urn:uuid:$1-$2-8$3-8$4-$5')"
    records = (
        pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            to_utf8_bytes("html").alias("payload"),
        )
        .selectExpr("*", "length(payload) AS size", "sha2(payload, 256) AS digest")
        .withColumns({"record_id": expr(record_id), "url": make_valid_utf8("url")})
    )
    candidates = stage(records.where(col("size") >= min_revisit_bytes).drop("payload"))
    sort_key = struct(isnull("page_id").alias("is_last"), "page_id", "record_id", "url")
    ranked = with_group_min(
        candidates, "original", sort_key, key="digest", spread_by="record_id"
    )
    revisits = (
        ranked.where("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )
    return records.join(stage(revisits), "record_id", "left")


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dictionaries, in small batches to bound memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_AT_ONCE)
            for batch in batches
            for i in range(0, len(batch), _ROWS_AT_ONCE)
        )
        for rows in batched(
            func(chain.from_iterable(chunk.to_pylist() for chunk in chunks)),
            _ROWS_AT_ONCE,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _write_bundles(
    pages: Iterator[dict], uri: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[dict]:
    fs, folder = _open_folder(uri)
    for first_page in pages:
        fs.create_dir(folder)
        bundle_id = uuid.uuid4()
        name = f"{TaskContext.get().partitionId():05d}-{bundle_id.hex}.warc.zst"
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            writer.add(build_info_record(bundle_id.urn, name, date))
            for page in chain([first_page], pages):
                record = build_page_record(page, date)
                frame, offset = writer.add(record)
                location = {
                    "bundle": name,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                yield {
                    "record_id": page["record_id"],
                    "page_id": page["page_id"],
                    **location,
                }
                if writer.written >= bundle_bytes:
                    break
            writer.finish()


def _scan_runs(runs: Iterator[dict], uri: str) -> Iterator[dict]:
    for reader, bundle_runs in _group_by_bundle(runs, uri):
        for run in bundle_runs:
            for frame in range(
                run["frame"], min(run["frame"] + _FRAMES_PER_RUN, len(reader))
            ):
                yield from parse_pages(reader.frame(frame))


def _fetch_records(places: Iterator[dict], uri: str) -> Iterator[dict]:
    for reader, bundle_locations in _group_by_bundle(places, uri):
        for frame, frame_locations in groupby(bundle_locations, itemgetter("frame")):
            content = reader.frame(frame)
            for location in frame_locations:
                yield from parse_pages(
                    content[
                        location["offset"] : location["offset"] + location["length"]
                    ]
                )


def _group_by_bundle(
    rows: Iterable[dict], uri: str
) -> Iterator[tuple[SeekableReader, Iterator[dict]]]:
    fs, folder = _open_folder(uri)
    for name, bundle_rows in groupby(rows, itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{name}") as stream:
            yield SeekableReader(stream), bundle_rows


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
