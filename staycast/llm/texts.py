"""Helpers for processing arbitrarily long texts in Python in bounded-size chunks."""

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Word delimiters, for use inside a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

SHINGLE_SEED = 42

_WHITESPACE = re.compile(f"[{WHITESPACE_CHARS}]".encode())
_SHINGLE_PASSAGE_BYTES = 2**18


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def split_passages(text: bytes, target_bytes: int) -> Iterator[bytes]:
    """Split text into consecutive chunks of ``target_bytes``, extending each to the next whitespace or end of text."""
    start = 0
    while start < len(text):
        delimiter = _WHITESPACE.search(text, start + target_bytes)
        end = delimiter.start() if delimiter else len(text)
        yield text[start:end]
        start = end


def shingle_hashes(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all ``length``-word shingles, batched by passage, with ASCII letters lowercased.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words, n_words = [], 0
    for passage in split_passages(text, _SHINGLE_PASSAGE_BYTES):
        new_words = passage.lower().split()
        words = [*words[max(len(words) - length + 1, 0) :], *new_words]
        n_words += len(new_words)
        if len(words) >= length:
            shingles = map(
                b" ".join,
                zip(
                    *(islice(words, offset, None) for offset in range(length)),
                    strict=False,
                ),
            )
            yield np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
            )
    if 0 < n_words < length:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SHINGLE_SEED)], "<u8")


def batch_texts(
    texts: pa.Array, target_chars: int = 2**20
) -> Iterator[tuple[int, list[str]]]:
    """Decode ``to_utf8_bytes`` output into batches of about ``target_chars`` characters, each with its start index."""
    start_index, batch, n_chars = 0, [], 0
    for text in texts:
        batch.append(text.as_py().decode(errors="replace"))
        n_chars += len(batch[-1])
        if n_chars >= target_chars:
            yield start_index, batch
            start_index = start_index + len(batch)
            batch = []
            n_chars = 0
    if batch:
        yield start_index, batch
