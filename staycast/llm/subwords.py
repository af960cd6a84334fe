"""Bag-of-subwords features: character n-grams of length 3 to 6 from each lowercased word, including its boundaries.

A word is a sequence of letters and digits. Each subword is identified by a 64-bit hash of its characters.
"""

import re
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np

MIN_SUBWORD_LENGTH = 3
MAX_SUBWORD_LENGTH = 6

# Smoothing term added to each text's subword total, equivalent to about 100 words. Without it, a single spurious
# match would have a high relative frequency in a very short text.
PADDING = 1500

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15

# Hash texts in windows of this many characters to bound array sizes regardless of text length.
_WINDOW = 2**16

_FILTER_BITS = 18

_WORD = re.compile(r"[^\W_]+")


class SubwordBags(NamedTuple):
    """A sparse document-term matrix in COO format, holding each vocabulary entry's relative frequency per text."""

    rows: np.ndarray
    entries: np.ndarray
    shares: np.ndarray


def subword_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every subword occurrence, in batches."""
    padded = [f" {text.lower()} " for text in texts]
    end_offsets = np.cumsum(list(map(len, padded)))
    joined = "".join(padded)
    for start in range(0, len(joined), _WINDOW):
        size = min(_WINDOW, len(joined) - start)
        window = joined[start : start + size + MAX_SUBWORD_LENGTH].ljust(
            size + MAX_SUBWORD_LENGTH
        )
        characters = np.frombuffer(window.encode("utf-32-le"), "<u4")
        is_alnum = np.strings.isalnum(characters.view("<U1"))
        code_points = np.where(is_alnum, characters, ord(" ")).astype(np.uint64)
        rows = np.repeat(
            np.arange(len(texts)),
            np.diff(end_offsets.clip(start, start + size), prepend=start),
        )

        hashes = np.zeros(size, np.uint64)
        within_word = np.ones(size, bool)
        for offset in range(MAX_SUBWORD_LENGTH):
            hashes = (hashes + code_points[offset : offset + size]) * _MULTIPLIER
            if offset >= 2:
                within_word &= is_alnum[offset - 1 : offset - 1 + size]
            if offset >= MIN_SUBWORD_LENGTH - 1:
                indices = np.flatnonzero(within_word)
                yield rows[indices], hashes[indices].view(np.int64)


def subword_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted subword hashes and their counts, counting each distinct word once per text."""
    distinct_words = [
        " ".join(set(map(itemgetter(0), _WORD.finditer(text.lower()))))
        for text in texts
    ]
    partial_counts = [np.empty((2, 0), np.int64)]
    for _, hashes in subword_hashes(distinct_words):
        partial_counts.append(np.stack(np.unique_counts(hashes)))
        if sum(part.size for part in partial_counts[1:]) > max(
            partial_counts[0].size, MAX_SUBWORD_LENGTH * _WINDOW
        ):
            partial_counts = [_merge_counts(partial_counts)]
    hashes, counts = _merge_counts(partial_counts)
    return hashes, counts


def distinct_subwords(text: str) -> np.ndarray:
    """Return the sorted hashes of a text's distinct subwords."""
    return subword_counts([text])[0]


def build_subword_bags(texts: list[str], vocabulary: np.ndarray) -> SubwordBags:
    """Vectorize texts over a sorted hash vocabulary. Out-of-vocabulary subwords count only towards a text's total."""
    # Prefilter on the top hash bits to reject most out-of-vocabulary subwords before the binary search.
    prefix_filter = np.zeros(2**_FILTER_BITS, bool)
    prefix_filter[vocabulary >> (64 - _FILTER_BITS)] = True
    totals = np.full(len(texts), PADDING)
    partial_counts = [np.empty((2, 0), np.int64)]
    for rows, hashes in subword_hashes(texts):
        totals += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
        candidates = np.flatnonzero(prefix_filter[hashes >> (64 - _FILTER_BITS)])
        term_ids = np.searchsorted(vocabulary, hashes[candidates])
        in_vocab = vocabulary.take(term_ids, mode="clip") == hashes[candidates]
        partial_counts.append(
            np.stack(
                np.unique_counts(
                    (rows[candidates] * len(vocabulary) + term_ids)[in_vocab]
                )
            )
        )
    flat_indices, counts = _merge_counts(partial_counts)
    rows, term_ids = np.divmod(flat_indices, max(len(vocabulary), 1))
    return SubwordBags(rows, term_ids, counts / totals[rows])


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Merge stacked ``[keys, counts]`` arrays into one, sorted by key with counts summed per key."""
    keys, counts = np.concatenate(partial_counts, axis=1)
    keys, inverse = np.unique(keys, return_inverse=True)
    return np.stack([keys, np.bincount(inverse, counts).astype(np.int64)])
