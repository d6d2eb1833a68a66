"""Test the additive model on known functions and the quality classifier on held-out texts."""

import numpy as np
import pytest

from folhinha.llm.additive import CyclicBoosting
from folhinha.llm.quality import QualityClassifier, compute_text_statistics
from tests.llm.corpus import ZipfTextGenerator, make_df, with_conflicting_columns
from tests.support import collect_sorted_rows

LABELS = "doc_id BIGINT, label INT"


def train_and_evaluate(estimator, label_fn):
    train, test = np.random.default_rng(0).uniform(-1, 1, (2, 3000, 4))
    model = estimator.fit(train, label_fn(train).astype(int))
    return model, np.mean((model.probability(test) >= 0.5) == label_fn(test))


def test_main_effect_learns_nonlinear_function():
    _, accuracy = train_and_evaluate(
        CyclicBoosting(pairs=0), lambda x: np.sin(7 * x[:, 2]) > 0
    )
    assert accuracy > 0.97


def test_learning_interaction_requires_pairwise_term():
    def has_opposite_signs(x):
        return x[:, 1] * x[:, 3] < 0

    assert train_and_evaluate(CyclicBoosting(pairs=0), has_opposite_signs)[1] < 0.6
    model, accuracy = train_and_evaluate(CyclicBoosting(pairs=1), has_opposite_signs)
    assert accuracy > 0.95 and (1, 3) in model.tables


def test_computes_statistics_for_short_text():
    stats = compute_text_statistics("Go go GO!\nGo go GO!\n\n42")
    assert (stats.words, stats.commonest_word, stats.doubled_words) == (7, 4 / 7, 2 / 7)
    assert (stats.repeated_lines, stats.finished_lines, stats.capitals) == (
        1 / 3,
        2 / 3,
        0.5,
    )
    assert not any(compute_text_statistics(""))


@pytest.fixture(scope="module")
def examples():
    # Negative examples are deliberately corrupted prose.
    generator = ZipfTextGenerator()
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:5] * 80,
    )
    positives = [(generator.prose(1 + n % 9), 1) for n in range(300)]
    negatives = [
        (corruptions[n % 3](generator.prose(1 + n % 7)), 0) for n in range(120)
    ]
    return [(n, text, label) for n, (text, label) in enumerate(positives + negatives)]


@pytest.fixture(scope="module")
def classifier(spark, examples):
    docs = make_df(spark, [row[:2] for row in examples * 2] + [(None, "x"), (-1, None)])
    labels = [(n, label) for n, _, label in examples[::2]] + [
        (None, 1),
        (1, None),
        (-1, 0),
    ]
    return QualityClassifier.fit(
        with_conflicting_columns(docs, "label"), make_df(spark, labels, LABELS)
    )


def test_keeps_only_high_quality_held_out_documents(spark, examples, classifier):
    held_out_df = with_conflicting_columns(
        make_df(spark, (row[:2] for row in examples[1::2])), "score"
    )
    retained_rows = collect_sorted_rows(classifier.keep(held_out_df), "doc_id", "score")
    assert retained_rows == [(n, "clash") for n, _, label in examples[1::2] if label]


def test_scores_all_edge_case_rows(spark, classifier):
    records = [
        (None, None),
        (1, ""),
        (2, ZipfTextGenerator().prose(5000)),
        (3, "same"),
        (3, "same"),
    ]
    docs = with_conflicting_columns(make_df(spark, records), "score", "predicted")
    null_row, empty_row, long_row, original_row, duplicate_row = collect_sorted_rows(
        classifier.score(docs), "doc_id", "score", "predicted"
    )
    assert null_row[1:] == empty_row[1:] and original_row == duplicate_row
    assert all(
        0 <= score <= 1 and label == (score >= 0.5)
        for _, score, label in (null_row, long_row, original_row)
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs = make_df(spark, [(1, "anything")])
    scored_df = QualityClassifier.fit(docs, make_df(spark, [], LABELS)).score(docs)
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)]
