import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from staycast.llm.simhash import (
    build_anchor_entries,
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    simhash_groups,
)
from staycast.sources.small import create_local_df
from tests.llm.support import prose, reference_connected_components, make_documents_df

LONG_TEXT = prose("long", 60_000)
ORIGINAL_TEXT = prose("original", 900)
DOCUMENTS = [
    *((i, prose(i, 60)) for i in range(20)),
    *((100 + i, f"{ORIGINAL_TEXT} ending{i}") for i in range(60)),
    *((200 + i, prose(3, 60).upper()) for i in range(30)),
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "One",
            "one\x0b",
            "two\xa0words",
            "two words",
            "É é",
            "é é",
        ],
        300,
    ),
    (400, LONG_TEXT),
    (401, LONG_TEXT[: len(LONG_TEXT) // 2] + prose("other half", 30_000)),
    *[(5, prose(5, 60))] * 3,
]


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.fixture(scope="module")
def expected() -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in DOCUMENTS}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return {
        doc_id: (signed(fingerprints[doc_id]), root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    }


def test_groups_match_brute_force(cramped, expected):
    actual = simhash_groups(make_documents_df(cramped, DOCUMENTS)).collect()
    assert sorted(actual) == sorted(
        (doc_id, *expected[doc_id]) for doc_id, _ in DOCUMENTS
    )
    sizes = Counter(root for _, root in expected.values())
    assert (sizes[100], sizes[3], sizes[300], sizes[303], sizes[401]) == (
        60,
        31,
        3,
        2,
        1,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, expected):
    shared_id_rows = [
        (None, prose(0, 60)),
        (None, prose("no id", 60)),
        (7, prose("same id", 60)),
    ]
    documents_df = make_documents_df(spark, DOCUMENTS + shared_id_rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    representatives = [
        (root, dict(DOCUMENTS)[root])
        for root in {root for _, root in expected.values()}
    ]
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(representatives + shared_id_rows[1:])


@pytest.mark.parametrize("length", [1, 5])
def test_shingle_size_is_configurable(spark, length):
    rows = list(enumerate(prose(num_words, num_words) for num_words in range(8)))
    actual = (
        make_documents_df(spark, rows)
        .select("doc_id", fingerprint("text", length))
        .collect()
    )
    assert actual == [
        (doc_id, signed(reference_simhash(text, length))) for doc_id, text in rows
    ]


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_connected_components_match_brute_force_at_each_hamming_distance(
    spark, distance
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(400):
        bits = rng.getrandbits(64)
        fingerprints |= {
            bits,
            bits
            ^ sum(
                1 << i
                for i in rng.sample(range(64), rng.choice([1, distance, distance + 1]))
            ),
        }
    expected_edges = [
        (signed(a), signed(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    nodes = list(map(signed, fingerprints))
    edges = build_fingerprint_edges(
        create_local_df(spark, [(node,) for node in nodes], "fingerprint long"),
        distance,
    ).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected_edges)


def test_each_segment_probes_exactly_the_codewords_within_two_bits(spark):
    def is_codeword(word: int) -> bool:
        return all(
            sum(word >> i & i >> bit & 1 for i in range(32)) % 2 == 0
            for bit in range(5)
        )

    bits = 0x1234_5678_0000_000E
    entries = build_anchor_entries(
        create_local_df(spark, [(bits,)], "item long"), 3
    ).collect()
    for segment, word in enumerate([bits % 2**32, bits >> 32]):
        masks = (
            sum(1 << i for i in positions)
            for count in range(3)
            for positions in combinations(range(1, 32), count)
        )
        nearest, *others = (
            (word ^ mask) >> 1 << 1 | segment
            for mask in masks
            if is_codeword(word ^ mask)
        )
        actual = sorted(
            (entry.is_host, entry.anchor)
            for entry in entries
            if entry.anchor % 2 == segment
        )
        assert actual == sorted(
            [(True, nearest), *((False, anchor) for anchor in (nearest, *others))]
        )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_documents_df(spark, [])).collect() == []
