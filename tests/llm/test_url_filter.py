"""Test URL segmentation, naive Bayes scoring and rule matching against reference results."""

import itertools
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from folhinha.llm import recipe
from folhinha.llm.url_filter import UrlFilter, count_words, viterbi
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import collect_sorted_rows

# All URLs are synthetic. Each example includes its expected tokens.
TEXT = "best casino deals garden news club test the deal s " * 20
LABELED_URLS = [
    ("http://casinodeals.test/best", True, "casino deals test best"),
    ("http://casino-club.test/", True, "casino club test"),
    ("http://gardennews.test/the/news", False, "garden news test the news"),
    ("http://garden-club.test/7", False, "garden club test"),
    ("http://thenews.test", False, "the news test"),
]
UNSEEN_URL_TOKENS = {
    "https://BestCasino24.test/casinodeals?news#garden": "best casino test casino deals",
    "https://bestgardenqzx.test/": "best garden qzx test",
    "no scheme": "",
    None: "",
}
URL_RULE_CASES = [
    (
        "https://WWW.Example.NET/en/1?x=/de/",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("x://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("x://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("x://net/a://org/fr/", "net", "/a://org/fr/", "net/", "block"),
    ("x://casino.org/fr/\ncasino", "casino.org", "/fr/\ncasino", "org/fr/", "allow"),
    ("x://example.com/de/#top", "example.com", "/de/", "example.com/de/", "block"),
    ("x://example.net?/en/", "example.net", "", None, "allow"),
    ("x://Éxample.net:80/", "Éxample.net:80", "/", None, "allow"),
    ("x://" + "q" * 20_000, "q" * 20_000, "", None, "allow"),
    ("", "", "", None, "allow"),
]


@given(st.text("ab", min_size=1, max_size=8))
def test_viterbi_finds_maximum_likelihood_segmentation(text):
    log_probs = {"a": -3.0, "ab": -4.0, "bab": -5.0, "bb": -9.0}

    def log_likelihood(words):
        return sum(
            log_probs.get(word, -math.log(100) - len(word) * math.log(10))
            for word in words
        )

    spans = itertools.combinations(range(len(text) + 1), 2)
    edges = [
        {"start": i, "stop": j, "log_p": log_probs[text[i:j]]}
        for i, j in spans
        if text[i:j] in log_probs
    ]
    segmentations = (
        [text[i:j] for i, j in itertools.pairwise((0, *split_points, len(text)))]
        for num_splits in range(len(text))
        for split_points in itertools.combinations(range(1, len(text)), num_splits)
    )
    actual = viterbi(text, edges, 99)
    assert "".join(actual) == text
    assert log_likelihood(actual) == pytest.approx(
        max(map(log_likelihood, segmentations))
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    rules = [*recipe.URL_RULES, recipe.URL_RULES[0], (None, "/", "block")]
    examples = [row[:2] for row in LABELED_URLS * 2] + [
        (None, True),
        ("x://garden.test", None),
    ]
    url_filter = UrlFilter(
        make_df(spark, rules, "host STRING, path STRING, verdict STRING"),
        make_df(spark, examples, "url STRING, blocked BOOLEAN"),
        count_words(make_df(spark, [(TEXT,), (None,)], "text STRING")),
    )
    pages = [
        *enumerate(UNSEEN_URL_TOKENS),
        *enumerate((row[0] for row in URL_RULE_CASES), 100),
        *[(None, "x://net/")] * 2,
    ]
    pages = make_df(spark, pages, "page_id BIGINT, url STRING")
    return url_filter.verdicts(
        with_conflicting_columns(pages, "host", "verdict", "blocked")
    )


def test_longest_matching_rule_takes_precedence(verdicts):
    actual = collect_sorted_rows(
        verdicts.filter("page_id >= 100"), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [row[1:] for row in URL_RULE_CASES]
    assert (
        collect_sorted_rows(verdicts.filter("page_id IS NULL"), "rule")
        == [("net/",)] * 2
    )


def test_unmatched_urls_are_scored_by_naive_bayes(verdicts):
    blocked_counts, allowed_counts = (
        Counter(
            word
            for _, blocked, words in LABELED_URLS
            if blocked == label
            for word in words.split()
        )
        for label in (True, False)
    )
    vocabulary = blocked_counts.keys() | allowed_counts.keys()

    def log_likelihood(counts, words):
        known_words = (word for word in words.split() if word in vocabulary)
        return sum(
            math.log((counts[word] + 1) / (counts.total() + len(vocabulary)))
            for word in known_words
        )

    actual = collect_sorted_rows(
        verdicts.filter("page_id < 100"), "page_id", "log_odds", "verdict", "host_words"
    )
    expected = [
        math.log(3 / 4)
        + log_likelihood(blocked_counts, words)
        - log_likelihood(allowed_counts, words)
        for words in UNSEEN_URL_TOKENS.values()
    ]
    assert [row[1] for row in actual] == pytest.approx(expected)
    assert [row[2:] for row in actual] == [
        ("block", ["best", "casino", "test"]),
        ("allow", ["best", "garden", "qzx", "test"]),
        ("allow", []),
        ("allow", []),
    ]
