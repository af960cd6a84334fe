from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from staycast.llm import tokens
from staycast.llm.packing import assemble_sequences, pack_chunks, plan_slots
from staycast.llm.tokens import ID_TYPE, tokenize_into_chunks
from tests.llm.support import prose, table, make_documents_df
from tests.support import group_rows_by, collect_dicts

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r\n",
    "\t",
    "a",
    "é",
    "'s",
    "1",
    ".",
    "<",
    "<|endoftext|>",
    "語",
    "😀",
    "\0",
    "\x1c",
]
UNICODE_WHITESPACE = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def sizes(tokenizer) -> np.ndarray:
    return tokens.token_byte_lengths(tokenizer)


def assert_same_token_ids(
    texts: list[str], tokenizer: Tokenizer, byte_lengths: np.ndarray | None
) -> None:
    actual = tokens.encode(
        pa.array(["skipped", *texts], pa.binary())[1:], tokenizer, byte_lengths
    )
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS * 3 + UNICODE_WHITESPACE), max_size=12).map(
            "".join
        ),
        max_size=20,
    )
)
def test_encoding_distinct_words_preserves_token_ids(tokenizer, sizes, texts):
    assert_same_token_ids(texts, tokenizer, sizes)


def test_text_can_span_multiple_batches(tokenizer, sizes, monkeypatch):
    monkeypatch.setattr(tokens, "_PORTION_WORDS", 700)
    assert_same_token_ids(
        [prose(1, 3_000), "x" * 5_000, prose(2, 10)], tokenizer, sizes
    )


def test_tokenizer_with_normalizer_encodes_full_text(tokenizer_path):
    lowercase_tokenizer = Tokenizer.from_file(tokenizer_path)
    lowercase_tokenizer.normalizer = normalizers.Lowercase()
    assert_same_token_ids(
        ["İ Am HERE", ""],
        lowercase_tokenizer,
        tokens.token_byte_lengths(lowercase_tokenizer),
    )


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max((size for size in bin_sizes if size + length <= 20), default=0)
        bin_sizes = list((Counter(bin_sizes) - Counter([best_fit])).elements()) + [
            best_fit + length
        ]

    planned_sizes = Counter()
    for slots in plan_slots(Counter(lengths), 20):
        for i in range(slots.pieces):
            sequence_id = slots.first_sequence + i // slots.each
            assert (
                planned_sizes[sequence_id]
                == slots.offset + i % slots.each * slots.length
            )
            planned_sizes[sequence_id] += slots.length
    assert sorted(planned_sizes.values()) == sorted(bin_sizes)
    assert sorted(planned_sizes) == list(range(len(bin_sizes)))


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // (length + 7) for length in range(1, 2049)}
    plan = plan_slots(histogram)
    assert len(plan) < 20_000 and sum(slots.pieces for slots in plan) == sum(
        histogram.values()
    )


def test_every_token_is_packed_exactly_once(cramped, tokenizer, tokenizer_path):
    documents = [(doc_id, prose(doc_id, doc_id % 40)) for doc_id in range(120)]
    documents += [
        (200, None),
        (201, " a" * 63),
        (202, " a" * 64),
        (203, prose("long", 9_000)),
        (None, "no id"),
    ]
    chunks_df = tokenize_into_chunks(
        make_documents_df(cramped, documents + [documents[9]] * 60), tokenizer_path, 64
    )
    packed_df = pack_chunks(chunks_df, 64)
    rows = collect_dicts(packed_df)
    for doc_id, doc_rows in group_rows_by(rows, "doc_id").items():
        ids = [
            *tokenizer.encode(
                dict(documents)[doc_id] or "", add_special_tokens=False
            ).ids,
            0,
        ]
        assert sum(row["length"] for row in doc_rows) == len(ids) * (
            61 if doc_id == 9 else 1
        )
        for row in doc_rows:
            assert (
                np.frombuffer(row["ids"], ID_TYPE).tolist()
                == ids[row["start"] :][: row["length"]]
            )
            assert (
                row["start"] + row["length"]
                == (len(ids) - 1) % 64 + 1 + 64 * row["piece"]
            )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in rows
    )
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) < 1.02 * sum(row["length"] for row in rows) / 64


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks_df = table(
        spark, [(1, 0, 3), (2, 0, 5)], "doc_id long, piece int, length long"
    )
    assert sorted(
        pack_chunks(chunks_df, 8)
        .select("doc_id", "sequence_id", "offset", "_rank0")
        .collect()
    ) == [
        (1, 0, 5, "extra"),
        (2, 0, 0, "extra"),
    ]
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_chunks(chunks_df, 4)


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert (
        pack_chunks(
            tokenize_into_chunks(make_documents_df(spark, []), tokenizer_path, 64), 64
        ).collect()
        == []
    )
