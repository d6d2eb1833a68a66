"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
import re
import time
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from folhinha.llm import gram_bands, line_dedup
from folhinha.llm.blocking import to_signed_int64
from folhinha.llm.line_dedup import LineDedup, piecewise_distance, with_simhash
from folhinha.plans.lineage import materialize
from tests.llm.corpus import (
    ZipfTextGenerator,
    brute_force_components,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_simhash(hashes):
    votes = (
        np.array(list(hashes), np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    return sum(
        1 << int(bit) for bit in np.flatnonzero(2 * votes.sum(axis=0) > len(votes))
    )


def edit_distance(a, b):
    positions = np.arange(len(b) + 1)
    b_chars = np.array(list(b))
    row = positions
    for i, char in enumerate(a, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char)))
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


@cache
def trigrams(text):
    return Counter(zip(text, text[1:], text[2:]))


def brute_force_duplicate_lines(records):
    """Return the duplicate line indices of each distinct record, using only edit similarity."""
    lines = []
    for record in sorted(
        set(records), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        for line_index, line in enumerate((record[1] or "").split("\n")):
            if words := re.findall(r"[^\W_]+", line.lower()):
                lines.append((record, line_index, " ".join(words)))

    def is_near_duplicate(left, right):
        (*_, a), (*_, b) = left, right
        max_edits = max(len(a), len(b)) // 5
        if a == b or abs(len(a) - len(b)) > max_edits:
            return a == b
        # A single edit changes at most three trigrams.
        return (trigrams(a) - trigrams(b)).total() <= 3 * max_edits and edit_distance(
            a, b
        ) <= max_edits

    duplicates = {record: [] for record in records}
    for index, root in enumerate(brute_force_components(lines, is_near_duplicate)):
        if index != root:
            duplicates[lines[index][0]].append(lines[index][1])
    return duplicates


@pytest.fixture(scope="module")
def records():
    generator = ZipfTextGenerator()
    base_lines = [generator.line(length) for length in (12, 40, 80)]
    texts = [
        "\n".join(
            [
                generator.line(8),
                generator.edited(base_lines[n % 3], n % 4),
                generator.line(20),
            ]
        )
        for n in range(60)
    ]
    # Three permutations of the same words share a fingerprint. Only adjacent swaps are near-duplicates.
    for _ in range(3):
        words = generator.random.sample(generator.vocabulary[:30], 30)
        texts += [" ".join(words), " ".join([words[1], words[0], *words[2:]])]
    long_line = generator.line(1500)
    texts += [long_line, "New " + long_line, "\n".join(["again"] * 300)]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, "\n---\n\n---\n"),
        (203, "Read more!\r\nREAD,  more\nfin"),
    ]
    return [
        *enumerate(texts),
        *edge_cases,
        edge_cases[-1],
        (204, "read more"),
        (None, "Fin."),
        (205, "ÁRVORE\nárvore"),
    ]


@pytest.fixture(scope="module")
def cleaned(spark, records):
    docs = with_conflicting_columns(
        make_df(spark, records), "line", "document", "cut", "n_lines", "row"
    )
    return LineDedup(max_bits=5, bucket_rows=3).report(docs)


def test_removed_lines_match_brute_force(cleaned, records):
    expected = brute_force_duplicate_lines(records)
    actual = collect_sorted_rows(cleaned, "doc_id", "text", "n_removed")
    originals = dict(records)
    assert len(actual) == len(records)
    for doc_id, text, n_removed in actual:
        original = originals[doc_id]
        removed = expected[doc_id, original]
        assert n_removed == len(removed)
        retained_lines = (
            line
            for n, line in enumerate((original or "").split("\n"))
            if n not in removed
        )
        assert text == (original and "\n".join(retained_lines))
    assert (
        sum(
            bool(duplicates)
            for (doc_id, _), duplicates in expected.items()
            if doc_id in range(60, 66)
        )
        == 3
    )


def test_default_settings_match_brute_force_edit_similarity(spark):
    # Synthetic lines with deliberate word substitutions and character deletions.
    generator, texts = ZipfTextGenerator(3), []
    for length in (1, 2, 3, 5, 8, 12, 16, 20, 57, 120) * 3:
        line, other_line = generator.line(length), generator.line(length)
        mistyped = "".join(char for n, char in enumerate(other_line) if n % 40 != 2)
        texts += [
            line,
            generator.edited(line, max(length // 8, 1)),
            other_line,
            mistyped,
        ]
    records = list(enumerate(texts))
    expected = [
        (doc_id, len(duplicates))
        for (doc_id, _), duplicates in brute_force_duplicate_lines(records).items()
    ]
    assert (
        collect_sorted_rows(
            LineDedup().report(make_df(spark, records)), "doc_id", "n_removed"
        )
        == expected
    )
    assert 40 < sum(n_removed for _, n_removed in expected) < 60


def test_handles_edge_case_rows(cleaned):
    assert collect_sorted_rows(
        cleaned.filter("doc_id >= 200"), "doc_id", "text", "n_lines"
    ) == [
        (200, None, 0),
        (201, "", 1),
        (202, "\n---\n\n---\n", 5),
        (203, "Read more!\r", 3),
        (203, "Read more!\r", 3),
        (204, "", 1),
        (205, "ÁRVORE", 2),
    ]


def test_simhash_matches_majority_vote_at_every_counter_width(spark):
    rng = random.Random(0)
    hash_lists = [
        [rng.getrandbits(64) for _ in range(n)]
        for n in (1, 2, 250, 251, 65_000, 65_001)
    ]
    hash_lists += [[bits] * n for bits in (0, 2**64 - 1) for n in (250, 65_000)]
    records = (
        (n, [to_signed_int64(h) for h in hashes]) for n, hashes in enumerate(hash_lists)
    )
    actual_df = with_simhash(make_df(spark, records, "id INT, hashes ARRAY<BIGINT>"))
    assert collect_sorted_rows(actual_df) == [
        (n, to_signed_int64(reference_simhash(hashes)))
        for n, hashes in enumerate(hash_lists)
    ]


def test_piecewise_upper_bound_suffices_for_scattered_insertions_and_deletions(spark):
    # Synthetic lines with deliberate word deletions.
    generator = ZipfTextGenerator(5)
    similar_pairs = []
    for length in (60, 200, 600):
        words = list(enumerate(generator.line(length).split()))
        similar_pairs.append(
            tuple(" ".join(w for n, w in words if n % 30 != k) for k in (3, 18))
        )
    other_pairs = [
        ("a", "b"),
        ("é😀 " * 40, "é😀 " * 35),
        (generator.line(300), generator.line(280)),
    ]
    pairs_df = make_df(spark, similar_pairs + other_pairs, "left STRING, right STRING")
    for left, right, bound in collect_sorted_rows(
        pairs_df.withColumn("bound", piecewise_distance())
    ):
        assert bound >= edit_distance(left, right)
        assert (left, right) in other_pairs or bound <= len(left) // 5


def test_lsh_meets_recall_target_for_lines_sharing_half_their_ngrams(spark):
    # Synthetic pairs of random-character lines whose first two thirds are identical.
    rng, lines = random.Random(0), []
    for pair_id, length in enumerate((12, 21, 36, 72, 120, 600) * 100):
        chars = "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(2 * length))
        prefix_length = 2 * length // 3 + 2 + length // 60
        other_line = chars[:prefix_length] + chars[length + prefix_length :]
        lines += [(2 * pair_id, chars[:length]), (2 * pair_id + 1, other_line)]
    sketches_df = gram_bands.compute_sketches(
        make_df(spark, lines, "variant BIGINT, wording STRING"), 0.8
    )
    (shared_bands_df,) = gram_bands.find_shared_bands(sketches_df)
    assert shared_bands_df.select("variant").distinct().count() >= 0.98 * len(lines)


def test_lines_with_common_prefix_are_compared_without_materializing_all_pairs(
    spark, monkeypatch
):
    # Synthetic random-character lines: a common prefix plus a suffix just too long for a match.
    # An edited suffix keeps every other character, so it shares no more n-grams than any other line.
    rng = random.Random(1)
    materialized_counts = Counter()

    def make_random_string(length):
        return "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(length))

    def materialize_and_count(df, purpose):
        df = materialize(df, purpose)
        materialized_counts[purpose] += df.count()
        return df

    prefix = make_random_string(120)
    suffixes = [make_random_string(34) for _ in range(300)]
    edited_suffixes = [
        "".join(make_random_string(1) + char for char in suffix[1::2])
        for suffix in suffixes[:20]
    ]
    short_suffixes = [make_random_string(2) for _ in range(30)]
    texts = [prefix + suffix for suffix in suffixes + edited_suffixes + short_suffixes]
    monkeypatch.setattr(line_dedup, "materialize", materialize_and_count)
    duplicates_df = LineDedup().repeats(make_df(spark, enumerate(texts)))
    assert collect_sorted_rows(duplicates_df, "document.doc_id") == [
        (n,) for n in range(300, 350) if n != 320
    ]
    assert max(materialized_counts.values()) < 32 * len(texts)


def test_sketches_compute_all_96_minhashes_with_only_12_masks_per_ngram(spark, capsys):
    # Synthetic lines. The repetitive ones leave most bins empty.
    texts = [
        "a",
        "a" * 200,
        "ab " * 30,
        "é😀 " * 9,
        *map(ZipfTextGenerator(7).line, (4, 15, 300)),
    ]
    lines_df = make_df(spark, enumerate(texts), "variant BIGINT, wording STRING")
    sketches_df = gram_bands.compute_sketches(lines_df, 0.8)
    sketches_df.explain()
    # Each aggregate appears twice in the plan: once as partial and once as final.
    assert 0 < len(re.findall(r"gram\w*#\d+ \^", capsys.readouterr().out)) <= 2 * 12

    def hash_band(band_index):
        minhashes = (
            f"min(gram ^ {gram_bands._permutation_mask(band_index, row)})"
            for row in range(3)
        )
        return F.hash(*map(expr, minhashes))

    grouped_ngrams = gram_bands._explode_ngram_hashes(lines_df, 0.8).groupBy(
        "variant", "size"
    )
    expected_df = grouped_ngrams.agg(array(*map(hash_band, range(32))).alias("bands"))
    assert collect_sorted_rows(
        sketches_df, "variant", "size", "bands"
    ) == collect_sorted_rows(expected_df)
