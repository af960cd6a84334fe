"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from staycast.llm.texts import to_utf8_bytes

ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Byte lookup tables: ASCII whitespace, and bytes that can never start whitespace or a special token. All other Unicode
# whitespace starts with lead byte 0xC2 or 0xE1 to 0xE3, and special tokens start with "<" (0x3C).
_IS_WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_IS_WORD_START_BYTE = np.isin(
    np.arange(256),
    [*range(0x21, 0x3C), *range(0x3D, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)],
)

# Words are deduplicated in batches of roughly this many bytes of text and at most this many words.
_TOKENIZE_BATCH_BYTES = 2**23
_PORTION_WORDS = 2**21

_WORDS_PER_CALL = 256


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int = 0
) -> DataFrame:
    """Return one row per document chunk: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each ``text`` is encoded with the given ``tokenizers`` file, without adding special tokens, and ``end_id`` is
    appended. Only documents longer than ``max_tokens`` are split, and every chunk after the first is full. ``start``
    is the chunk's token offset, and ``ids`` holds its token ids as little-endian unsigned 32-bit integers.

    Null or empty text yields only ``end_id``. Each row is a separate document, even if its id is null or duplicated.
    Other columns are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, token_byte_lengths(tokenizer))
    )
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    tokenize = partial(
        _tokenize_batches,
        shared=broadcast_tokenizer,
        max_tokens=max_tokens,
        end_id=end_id,
    )
    return texts.withColumn("text", to_utf8_bytes("text")).mapInArrow(
        tokenize, _CHUNK_SCHEMA
    )


def token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None if tokens may alter the text or cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch("<[!-~]+", token.content)
            and not token.lstrip
            and not token.rstrip
            for token in added
        )
    ):
        vocabulary = tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
    return None


def encode(
    texts: pa.BinaryArray, tokenizer: Tokenizer, sizes: np.ndarray | None
) -> list[np.ndarray]:
    """Return the token ids of each UTF-8 text, deduplicating words before encoding if ``sizes`` is given.

    ``sizes`` comes from ``token_byte_lengths``. The tokenizers it supports always start a new token at the whitespace
    character preceding a word, so texts can safely be split and concatenated there.
    """
    if sizes is None:
        return [
            np.array(_encode_text(tokenizer, text.as_py()), ID_TYPE) for text in texts
        ]
    data, text_offsets = _concat_texts(texts)
    is_boundary = _word_starts(data, text_offsets)
    is_boundary[text_offsets] = True
    splits = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.BinaryArray.from_buffers(
        pa.binary(), len(splits) - 1, [None, pa.py_buffer(splits), pa.py_buffer(data)]
    )

    encoded = [pa.array([], pa.list_(pa.uint32()))]
    for batch_start in range(0, len(words), _PORTION_WORDS):
        dict_array = words.slice(batch_start, _PORTION_WORDS).dictionary_encode()
        encoded.append(
            _encode_words(dict_array.dictionary, tokenizer, sizes).take(
                dict_array.indices
            )
        )
    ids_by_word = pa.concat_arrays(encoded)
    ids = ids_by_word.values.to_numpy()
    starts = ids_by_word.offsets.to_numpy()[np.searchsorted(splits, text_offsets)]
    return [ids[start:end] for start, end in pairwise(starts)]


def _encode_words(
    words: pa.BinaryArray, tokenizer: Tokenizer, sizes: np.ndarray
) -> pa.ListArray:
    """Encode words as concatenated text, then recover each word's tokens from cumulative token byte lengths."""
    data, offsets = _concat_texts(words)
    can_concat = _word_starts(data, offsets)[offsets]
    can_concat[::_WORDS_PER_CALL] = False
    encoded = (
        _encode_text(tokenizer, data[start:end].tobytes())
        for start, end in pairwise(offsets[~can_concat])
    )
    ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
    return pa.ListArray.from_arrays(
        np.searchsorted(sizes[ids].cumsum(), offsets, "right"), ids
    )


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids


def _concat_texts(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, texts.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking whitespace directly before a word in the same text."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = _IS_WHITESPACE[data[:-1]] & _IS_WORD_START_BYTE[data[1:]]
    is_start[offsets - 1] = False
    return is_start


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threading: a task has only one core, and each thread would fill its own cache.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in batches:
        sub_batch_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            // _TOKENIZE_BATCH_BYTES
        )
        for offset, count in zip(
            *np.unique(sub_batch_ids, return_index=True, return_counts=True)[1:],
            strict=True
        ):
            chunks = []
            for row, encoded in enumerate(
                encode(batch["text"].slice(offset, count), *shared.value), offset
            ):
                ids = np.append(encoded, end_id).astype(ID_TYPE)
                ends = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
                for chunk_index, (start, end) in enumerate(pairwise([0, *ends])):
                    chunks.append(
                        (row, chunk_index, start, end - start, ids[start:end].tobytes())
                    )
            rows, chunk_indices, starts, lengths, packed_ids = map(
                pa.array, zip(*chunks, strict=True)
            )
            columns = [
                batch["doc_id"].take(rows),
                chunk_indices.cast(pa.int32()),
                starts,
                lengths,
                packed_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )
