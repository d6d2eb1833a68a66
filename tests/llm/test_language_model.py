"""Test the sampler against exact enumeration, and scores against counts and a reference model."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from folhinha.llm.language_model import PitmanYorScorer
from folhinha.llm.seating import MAX_EXACT_CUSTOMERS, PitmanYor
from tests.llm.corpus import ZipfTextGenerator, make_df, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id BIGINT, text STRING, learn BOOLEAN"
END_TOKEN = None


def enumerate_seatings(process, dishes, parent_probs):
    """Enumerate Chinese restaurant process seatings and sum probabilities by per-dish table counts."""
    state_probs = Counter({tuple(() for _ in parent_probs): 1.0})
    for num_seated, dish in enumerate(dishes):
        state_probs, prev_probs = Counter(), state_probs
        for state, prob in prev_probs.items():
            table_sizes = state[dish]
            new_table_weight = (
                process.strength + process.discount * sum(map(len, state))
            ) * parent_probs[dish]
            transitions = [((*table_sizes, 1), new_table_weight)]
            transitions += [
                ((*table_sizes[:k], n + 1, *table_sizes[k + 1 :]), n - process.discount)
                for k, n in enumerate(table_sizes)
            ]
            for sizes, weight in transitions:
                next_state = (*state[:dish], tuple(sorted(sizes)), *state[dish + 1 :])
                state_probs[next_state] += (
                    prob * weight / (process.strength + num_seated)
                )
    table_count_probs = Counter()
    for state, prob in state_probs.items():
        table_count_probs[tuple(map(len, state))] += prob
    return table_count_probs


def test_gibbs_sampler_converges_to_exact_posterior():
    process, num_chains = PitmanYor(0.6, 1.5), 20_000
    exact = enumerate_seatings(process, [0] * 5 + [1] * 3 + [2], [0.5, 0.3, 0.2])
    dishes = (
        np.tile([5, 3, 1], num_chains),
        np.ones(3 * num_chains, int),
        np.repeat(np.arange(num_chains), 3),
    )
    tables = process.reseat(
        np.random.default_rng(0),
        *dishes,
        np.tile([0.5, 0.3, 0.2], num_chains),
        np.zeros(num_chains),
        9,
    )
    sample_counts = Counter(map(tuple, tables.reshape(-1, 3).tolist()))
    for state, prob in exact.items():
        assert sample_counts[state] / num_chains == pytest.approx(
            prob / exact.total(), abs=0.01
        )


@pytest.mark.parametrize("parent", [0.001, 0.05, 0.9])
def test_asymptotic_approximation_matches_exact_sampler_at_cutoff(parent):
    def sample_table_counts(customers):
        ones = np.ones(3000, int)
        rng = np.random.default_rng(0)
        args = ones * customers, ones, np.arange(3000), ones * parent, ones * 1000
        return PitmanYor(0.8, 1).reseat(rng, *args, sweeps=4)

    exact = sample_table_counts(MAX_EXACT_CUSTOMERS)
    asymptotic = sample_table_counts(MAX_EXACT_CUSTOMERS + 1)
    assert asymptotic.mean() == pytest.approx(exact.mean(), rel=0.06)
    assert asymptotic.std() == pytest.approx(exact.std(), rel=0.25)


def tokens(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END_TOKEN]


def reference_model(scorer, train_texts):
    """Fit the model locally, averaging over Gibbs sweeps, and return a log10 probability scorer."""
    bigrams = Counter(
        pair
        for text in train_texts
        for pair in itertools.pairwise([END_TOKEN, *tokens(text)])
    )
    token_to_id = {
        word: n for n, word in enumerate(dict.fromkeys(word for _, word in bigrams))
    }
    context, word = (
        np.array([token_to_id[pair[side]] for pair in bigrams]) for side in (0, 1)
    )
    vocab_size = len(token_to_id)
    rng = np.random.default_rng(0)
    customers = np.array([*bigrams.values()])
    tables = np.ones(len(bigrams), int)
    ones = np.ones(vocab_size, int)
    samples = []
    for _ in range(30):
        parent_customers = np.bincount(word, tables).astype(int)
        parent_tables = scorer.parent.reseat(
            rng,
            parent_customers,
            ones,
            0 * ones,
            ones / (vocab_size + 1),
            np.zeros(1),
            4,
        )
        dish_counts = np.append(parent_customers, 0), np.append(parent_tables, 0)
        parent_probs = scorer.parent.predict(
            dish_counts,
            (parent_customers.sum(), parent_tables.sum()),
            1 / (vocab_size + 1),
        )
        tables = scorer.contexts.reseat(
            rng, customers, tables, context, parent_probs[word], 0 * ones, 1
        )
        dense = np.zeros((2, vocab_size + 1, vocab_size + 1))
        dense[:, context, word] = customers, tables
        samples.append(
            scorer.contexts.predict(
                dense, dense.sum(axis=2, keepdims=True), parent_probs
            )
        )
    mean_probs = np.mean(samples[10:], axis=0)
    np.testing.assert_allclose(mean_probs.sum(axis=1), 1)

    def score(text):
        token_ids = [
            token_to_id.get(token, vocab_size) for token in [END_TOKEN, *tokens(text)]
        ]
        return np.log10(mean_probs[token_ids[:-1], token_ids[1:]]).sum()

    return score


@pytest.fixture(scope="module")
def records():
    generator = ZipfTextGenerator(vocabulary=150)
    phrases = [generator.line(3) for _ in range(60)] + ["of the"] * 30
    base_records = [
        (n, " ".join(generator.random.choices(phrases, k=40)), n % 5 > 0)
        for n in range(150)
    ]
    edge_cases = [
        None,
        "",
        "OF\x0bThe É",
        "never seen before",
        " ".join(phrases * 300),
        generator.line(100),
    ]
    return (
        base_records
        + [(200 + n, text, False) for n, text in enumerate(edge_cases)]
        + [(300, None, True)]
    )


@pytest.fixture(scope="module")
def scorer():
    """Return a scorer with shards small enough to split the most frequent contexts and bigrams."""
    return PitmanYorScorer(shard_tokens=2048)


@pytest.fixture(scope="module")
def scores(spark, records, scorer):
    duplicates = [(None, "of the", None)] * 2
    docs = with_conflicting_columns(
        make_df(spark, records + duplicates, SCHEMA), "training", "score", "shard"
    )
    return {row.doc_id: row for row in scorer.score(docs, col("learn")).collect()}


def test_counts_and_base_scores_are_exact(records, scores):
    counts = Counter(
        token for _, text, is_train in records if is_train for token in tokens(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    tokens_by_doc = {doc_id: tokens(text) for doc_id, text, _ in records} | {
        None: tokens("of the") * 2
    }
    assert scores.keys() == tokens_by_doc.keys()
    for doc_id, doc_tokens in tokens_by_doc.items():
        row = scores[doc_id]
        num_known = sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            num_known,
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(doc_tokens)))


def test_sharded_model_matches_local_reference(records, scores, scorer):
    reference_score = reference_model(
        scorer, [text for _, text, is_train in records if is_train]
    )
    for doc_id, text, _ in records:
        assert scores[doc_id].score == pytest.approx(
            reference_score(text), rel=0.03, abs=0.15
        )


def test_held_out_text_scores_better_than_unigram_baseline_and_random_text(
    records, scores
):
    held_out = [scores[doc_id] for doc_id, _, is_train in records[:150] if not is_train]
    assert all(row.score > 0.7 * row.base_score for row in held_out)
    assert scores[205].perplexity > 10 * max(row.perplexity for row in held_out)


def test_scores_are_independent_of_partitioning_and_tokens_are_shuffled_once(
    spark, records, scores, scorer, capsys
):
    docs = make_df(
        spark, records[::-1] + [(None, "of the", None)] * 2, SCHEMA
    ).repartition(3)
    rescored_df = scorer.score(docs, col("learn"))
    actual = {row.doc_id: row.score for row in rescored_df.collect()}
    assert actual == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}, rel=1e-12
    )
    rescored_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("MapInArrow") == 1 and "ENSURE_REQUIREMENTS" not in plan


def test_empty_training_set_gives_probability_one(spark):
    scored_df = PitmanYorScorer(steps=1).score(make_df(spark, [(1, "a b")]), lit(False))
    assert collect_sorted_rows(scored_df) == [(1, 3, 0, 0, 0.0, 0.0, 1.0)]
