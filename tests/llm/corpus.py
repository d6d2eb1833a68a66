"""Synthetic text generation and brute-force reference helpers for tests."""

import contextlib
import io
import itertools
import random
import re
import string

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"


class ZipfTextGenerator:
    """Generates random text whose word frequencies follow Zipf's law."""

    def __init__(self, seed=0, vocabulary=3000):
        self.random = random.Random(seed)
        letters = (
            self.random.choices(string.ascii_lowercase, k=3 + n % 6)
            for n in range(vocabulary)
        )
        self.vocabulary = list(dict.fromkeys(map("".join, letters)))
        self._weights = list(
            itertools.accumulate(1 / (n + 8) for n in range(len(self.vocabulary)))
        )

    def words(self, num_words):
        return self.random.choices(
            self.vocabulary, cum_weights=self._weights, k=num_words
        )

    def line(self, num_words):
        return " ".join(self.words(num_words))

    def prose(self, num_lines):
        return "\n".join(
            f"{self.line(self.random.randint(12, 30)).capitalize()}."
            for _ in range(num_lines)
        )

    def edited(self, text, num_edits=1):
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.random.choice(self.vocabulary)
        return " ".join(words)


def make_df(spark, records, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples, coalesced to at most two partitions."""
    return spark.createDataFrame(list(records), schema).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def count_text_shuffles(df):
    """Count the shuffles in the query plan whose input includes full documents."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput .*(text|\brow)#", plan.getvalue()))


def brute_force_components(items, is_linked):
    """Return the lowest index in each item's connected component, with edges from ``is_linked``."""
    components = list(range(len(items)))
    for a, b in itertools.combinations(range(len(items)), 2):
        if components[a] != components[b] and is_linked(items[a], items[b]):
            new_root, old_root = sorted((components[a], components[b]))
            components = [new_root if root == old_root else root for root in components]
    return components
