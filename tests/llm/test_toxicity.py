"""Toxicity filter tests. All texts are synthetic, and the toxic ones have mild insults inserted."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from staycast.llm import subwords
from staycast.llm.labelled import sample_labelled_documents, deduplicate_sample
from staycast.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from tests.llm.support import prose, table, make_documents_df
from tests.support import column

INSULTS = ["blockhead", "nincompoop", "worthless", "dummköpfchen"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed: int, words: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(words // 70 + 1):
        tokens.insert(rng.randrange(words), rng.choice(insults))
    return " ".join(tokens)


CORPUS = [
    (doc_id, (prose if doc_id % 5 else insulting)(doc_id, 10 + doc_id * 7 % 400))
    for doc_id in range(700)
]
TRAINING_LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    documents_df = make_documents_df(
        spark, [*CORPUS, *CORPUS[:20], (900, None), (None, "no id")]
    )
    edge_case_labels = [
        (900, 0),
        (None, 1),
        (901, 1),
        (501, None),
        (502, 7),
        *TRAINING_LABELS[:9],
    ]
    return fit_toxicity_model(
        documents_df, table(spark, TRAINING_LABELS + edge_case_labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents(spark, model):
    documents_df = make_documents_df(spark, CORPUS[500:] + [CORPUS[501]])
    filtered_df = model.drop_toxic(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert column(filtered_df, "doc_id") == [
        *(doc_id for doc_id in range(500, 700) if doc_id % 5),
        501,
    ]


def test_detects_unseen_misspellings(model):
    misspelled = ["blokhead", "NINCOMPOOOP!", "worthles", "dumköpfchen"]
    assert (
        model.probabilities([insulting(1_000, 40, [word]) for word in misspelled]).min()
        > THRESHOLD
    )


def test_learns_inflected_stem_from_two_documents_but_not_from_one(spark):
    def inflect(stem: str, suffixes: str) -> str:
        return " ".join(stem + suffix for suffix in suffixes.split())

    rare_stem_rows = [
        (
            800,
            f"{prose(800, 200)} {inflect('quaxj', 'a e o um is')} {inflect('zwyqq', 'a e i o u um is ae')}",
        ),
        (801, f"{prose(801, 200)} {inflect('quaxj', 'i u ae orum')}"),
    ]
    labels_df = table(spark, [*TRAINING_LABELS, (800, 1), (801, 1)], LABELS_SCHEMA)
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, CORPUS + rare_stem_rows), labels_df
    )
    unseen_texts = [
        f"{prose(802, 150)} {inflect(stem, 'as os am ibus')}"
        for stem in ("quaxj", "zwyqq")
    ]
    insult_score, topic_score = fitted_model.probabilities(unseen_texts)
    assert insult_score > THRESHOLD > topic_score


def test_long_texts_are_not_truncated_and_empty_texts_are_not_toxic(spark, model):
    long_text = prose("long", 100_000)
    rows = enumerate(
        [f"{long_text} {' '.join(INSULTS * 75)}", long_text, None, "", "?! \n"]
    )
    toxic_score, clean_score, *empty_scores = column(
        make_documents_df(spark, rows).select(model.score().alias("score")), "score"
    )
    assert toxic_score > THRESHOLD > clean_score
    assert len(set(empty_scores)) == 1 and 0 <= empty_scores[0] < THRESHOLD


def test_fit_is_independent_of_partitioning(cramped, model):
    documents_df = make_documents_df(cramped, [(900, ""), *CORPUS[::-1]]).repartition(5)
    refitted_model = fit_toxicity_model(
        documents_df, table(cramped, [(900, 0), *TRAINING_LABELS], LABELS_SCHEMA)
    )
    np.testing.assert_array_equal(refitted_model.embeddings, model.embeddings)


def test_sample_size_is_bounded(spark):
    sample_df = sample_labelled_documents(
        make_documents_df(spark, CORPUS * 2),
        table(spark, TRAINING_LABELS, LABELS_SCHEMA),
        "toxic",
        rows=50,
        seed=1,
    )
    assert sample_df.count() == 50


def test_deduplicate_sample_removes_only_near_duplicates(spark):
    near_duplicates = [
        (doc_id, f"{prose('copied', 300)} {doc_id}") for doc_id in range(100, 200)
    ]
    labels_df = table(spark, [(doc_id, 0) for doc_id in range(200)], LABELS_SCHEMA)
    sample_df = sample_labelled_documents(
        make_documents_df(spark, CORPUS[:100] + near_duplicates),
        labels_df,
        "toxic",
        rows=500,
        seed=1,
    )
    assert sorted(column(deduplicate_sample(sample_df), "doc_id")) == list(range(101))


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "only clean ones"]
)
def test_model_fitted_without_toxic_examples_keeps_all_documents(spark, labels):
    documents_df = make_documents_df(spark, CORPUS[:10])
    assert (
        fit_toxicity_model(documents_df, table(spark, labels, LABELS_SCHEMA))
        .drop_toxic(documents_df)
        .count()
        == 10
    )


def test_each_word_is_counted_once_per_text(monkeypatch):
    monkeypatch.setattr(subwords, "_WINDOW", 2)
    hashes, counts = subwords.subword_counts(["ab AB, ab_ab abc", "", "ab"])
    assert hashes.tolist() == subwords.distinct_subwords("ab abc").tolist()
    assert sorted(counts) == [1, 1, 1, 1, 1, 2, 2, 3]


def test_subwords_match_character_ngrams_across_window_boundaries(monkeypatch):
    monkeypatch.setattr(subwords, "_WINDOW", 7)
    texts = ["Banana, bandana!", "", "a", "ÜBER-über 語語語語 b4n4n4"]
    row_ids, hashes = map(
        np.concatenate, zip(*subwords.subword_hashes(texts), strict=True)
    )
    for row_id, text in enumerate(texts):
        padded = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        ngrams = Counter(
            word[i:][:size]
            for word in padded
            for size in range(3, 7)
            for i in range(len(word) - size + 1)
        )
        assert sorted(Counter(hashes[row_ids == row_id]).values()) == sorted(
            ngrams.values()
        )
        assert set(subwords.distinct_subwords(text)) == set(hashes[row_ids == row_id])
    bags = subwords.build_subword_bags(texts, np.unique(hashes))
    sizes = np.bincount(row_ids)
    assert np.bincount(bags.rows, bags.shares) == pytest.approx(
        sizes / (sizes + subwords.PADDING)
    )
