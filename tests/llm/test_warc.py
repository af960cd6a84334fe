import io
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from staycast.llm.seekable import CorruptBundleError, SeekableReader, SeekableWriter
from staycast.llm.warc import Archive, resolve_revisits
from staycast.llm.warc_records import parse_pages
from tests.llm.support import prose, table

SCHEMA = "page_id long, url string, html string"
DUPLICATE_TEXT = prose("copied", 50)

# Synthetic pages, including some that mimic WARC headers and record delimiters.
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", prose(page_id, 200))
        for page_id in range(300)
    ),
    *((900 - i, "https://example.org/copy", DUPLICATE_TEXT) for i in range(150)),
    *(
        (page_id, None, html)
        for page_id, html in enumerate(
            [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50], 400
        )
    ),
    (
        500,
        "https://example.org/a b\r\nWARC-Type: revisit/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0😀",
    ),
    (501, "https://example.org/long", prose("long", 200_000)),
    (None, "https://example.org/no-id", DUPLICATE_TEXT),
    *[
        (7, "https://example.org/7", prose(7, 200)),
        (800, "https://example.org/copy", DUPLICATE_TEXT),
    ],
]


@pytest.fixture(scope="module")
def archive(cramped, tmp_path_factory) -> Archive:
    archive_dir = str(tmp_path_factory.mktemp("web archive"))
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    return Archive.write(
        table(cramped, PAGES, SCHEMA),
        archive_dir,
        captured_at,
        frame_bytes=3_000,
        bundle_bytes=100_000,
    )


def test_pages_round_trip_and_payloads_are_deduplicated(archive):
    records = resolve_revisits(archive.records()).collect()
    assert Counter((row.page_id, bytes(row.payload)) for row in records) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([*range(752, 901), None], 751) | {405: 404}
    urls = {row.page_id: row.url for row in records}
    assert (urls[400], urls[500]) == (
        None,
        "https://example.org/a%20b%0D%0AWARC-Type:%20revisit/%C3%BC",
    )


def test_bundles_are_standard_zstd_and_index_locates_records_in_frames(archive):
    index_entries = archive.index.collect()
    bundles = {
        path.name: path.read_bytes()
        for path in Path(archive.folder, "bundles").iterdir()
    }
    assert (
        set(bundles) == {entry.bundle for entry in index_entries} and len(bundles) > 2
    )
    for name, data in bundles.items():
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert (
            content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
            and b"WARC-Date: 2020-01-02T03:04:05Z" in content
        )

        num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        sizes = [
            compressed_size
            for compressed_size, _, _ in struct.iter_unpack(
                "<III", data[-9 - 12 * num_frames : -9]
            )
        ]
        assert (descriptor, magic) == (0x80, 0x8F92EAB1)
        assert struct.unpack_from("<II", data, sum(sizes)) == (
            0x184D2A5E,
            12 * num_frames + 9,
        )
        for entry in (entry for entry in index_entries if entry.bundle == name):
            frame = zstandard.decompress(
                data[sum(sizes[: entry.frame]) :][: sizes[entry.frame]]
            )
            [record] = parse_pages(frame[entry.offset :][: entry.length])
            assert record["record_id"] == entry.record_id


def test_fetches_records_by_id_and_ignores_files_from_failed_attempts(spark, tmp_path):
    archive = Archive.write(
        table(spark, PAGES[:40], SCHEMA).coalesce(1), str(tmp_path), frame_bytes=3_000
    )
    [bundle] = (tmp_path / "bundles").iterdir()
    (tmp_path / "bundles" / "00000-lost.warc.zst").write_bytes(
        bundle.read_bytes()[:999]
    )
    assert archive.records().count() == 40

    # Deliberately corrupt the first frame, which contains none of the requested records.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    requested_df = archive.index.filter("page_id IN (20, 21, 39)")
    fetched = {
        row.page_id: bytes(row.payload).decode()
        for row in archive.fetch(requested_df.union(requested_df)).collect()
    }
    assert fetched == {page_id: prose(page_id, 200) for page_id in (20, 21, 39)}


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-1],
        lambda data: data[:5],
        lambda data: data.replace(b"one", b"won"),
    ],
)
def test_corrupt_bundle_raises_error(damage):
    writer = SeekableWriter(stream := io.BytesIO(), frame_bytes=100)
    writer.add(b"one record")
    writer.finish()
    with pytest.raises(CorruptBundleError):
        SeekableReader(io.BytesIO(damage(stream.getvalue()))).frame(0)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        Archive.write(table(spark, [], SCHEMA), str(tmp_path)).records().collect() == []
    )
