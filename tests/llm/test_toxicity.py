"""Test the maximal segment scan against a reference, and the toxicity detector on held-out data."""

import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from folhinha.llm.toxicity import ToxicityDetector, find_maximal_segments
from tests.llm.corpus import ZipfTextGenerator, make_df, with_conflicting_columns
from tests.support import collect_sorted_rows

LABELS = "doc_id BIGINT, label INT"

# Synthetic placeholders for abusive words.
TOXIC_TOKENS = ["grök1", "grök2", "grök3", "grök4", "grök5"]


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = itertools.combinations(range(len(scores) + 1), 2)
    best_score, _, start, stop = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=[0] * 4
    )
    if best_score <= 0:
        return []
    left_segments = reference_segments(scores[:start], offset)
    right_segments = reference_segments(scores[stop:], offset + stop)
    return [
        *left_segments,
        (offset + start, offset + stop, best_score),
        *right_segments,
    ]


@given(st.lists(st.integers(-5, 4), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


@pytest.fixture(scope="module")
def examples():
    generator = ZipfTextGenerator()

    def generate_text(is_toxic):
        words = generator.words(generator.random.randint(30, 300))
        for token in generator.random.choices(TOXIC_TOKENS, k=3 * is_toxic):
            words.insert(generator.random.randrange(len(words)), token)
        return " ".join(words)

    return [(n, generate_text(n % 5 == 0), int(n % 5 == 0)) for n in range(1000)]


@pytest.fixture(scope="module")
def detector(spark, examples):
    duplicates = [(n, f"{examples[0][1]} harmless", 1) for n in range(2000, 2100)]
    training_rows = (
        examples[::2] + duplicates + [(None, "x", 1), (-1, None, 0), (-2, "x", None)]
    )
    docs_df = with_conflicting_columns(
        make_df(spark, (row[:2] for row in training_rows)), "label", "family"
    )
    return ToxicityDetector.fit(
        docs_df, make_df(spark, (row[::2] for row in training_rows), LABELS)
    )


def test_classifies_held_out_documents(spark, examples, detector):
    predictions = collect_sorted_rows(
        detector.score(make_df(spark, (row[:2] for row in examples[1::2]))),
        "doc_id",
        "predicted",
    )
    assert (
        sum(predicted != examples[doc_id][2] for doc_id, predicted in predictions) <= 3
    )


def test_duplicate_toxic_documents_do_not_add_benign_words_to_lexicon(detector):
    assert b"harmless" not in detector.lexicon.words
    assert {token.encode() for token in TOXIC_TOKENS} <= detector.lexicon.words.keys()


def test_flags_unseen_forms_by_stem_and_ignores_repeated_common_words(spark, detector):
    texts = [
        "so grökish and grökly",
        *(f"{word} " * 500 for word in ZipfTextGenerator().vocabulary[:100]),
    ]
    toxic_df = detector.score(make_df(spark, enumerate(texts))).filter("predicted = 1")
    assert collect_sorted_rows(toxic_df, "doc_id") == [(0,)]


def test_locates_all_toxic_passages_in_long_document(spark, detector):
    first = "GRÖK1, grök2 and grök3"
    last = "grök4 grök5 grök4"
    text = f"{'né ' * 30_000}“{first}” {'né ' * 30_000}{last}"
    ((predicted, passages),) = collect_sorted_rows(
        detector.score(make_df(spark, [(1, text)])), "predicted", "passages"
    )
    assert predicted == 1 and [text[p.start : p.end] for p in passages] == [first, last]


def test_same_passage_scores_lower_in_longer_document(spark, detector):
    docs_df = make_df(spark, [(n, "grök1 " + "né " * n) for n in (10, 100_000)])
    (_, short_doc_score), (_, long_doc_score) = collect_sorted_rows(
        detector.score(docs_df), "doc_id", "score"
    )
    assert short_doc_score > long_doc_score


def test_documents_without_words_get_minimum_score(spark, detector):
    docs_df = make_df(spark, [(None, None), (1, ""), (2, "?!"), (2, "?!")])
    scored_df = detector.score(
        with_conflicting_columns(docs_df, "score", "passages", "n_words")
    )
    assert collect_sorted_rows(scored_df, "predicted", "passages") == [(0, [])] * 4
    assert len(set(collect_sorted_rows(scored_df, "score"))) == 1


def test_predicts_non_toxic_when_fitted_without_labels(spark):
    docs_df = make_df(spark, [(1, " ".join(TOXIC_TOKENS))])
    assert collect_sorted_rows(
        ToxicityDetector.fit(docs_df, make_df(spark, [], LABELS)).score(docs_df),
        "predicted",
    ) == [(0,)]
