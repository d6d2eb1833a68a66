"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from folhinha.llm.decontamination import Decontaminator
from folhinha.llm.hamming_index import HammingIndex, RollingSimHash, fingerprints
from folhinha.llm.line_dedup import LineDedup
from tests.llm.corpus import ZipfTextGenerator, make_df, with_conflicting_columns
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def random_hashes(count, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def reference_simhash(hashes):
    bit_positions = np.arange(64, dtype=np.uint64)
    return int(
        (
            (2 * (hashes[:, None] >> bit_positions & 1).sum(axis=0) > len(hashes))
            << bit_positions
        ).sum()
    )


@pytest.mark.parametrize("size", [1, 14, 255, 256])
def test_rolling_simhash_matches_reference_for_each_window(size):
    hashes = np.concatenate([random_hashes(700), np.full(300, 2**64 - 1, np.uint64)])
    expected = [
        reference_simhash(hashes[n : n + size]) for n in range(len(hashes) - size + 1)
    ]
    assert RollingSimHash(hashes, size).sliding(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 7, 14, 17])
def test_hamming_index_returns_exactly_the_codes_within_radius(radius):
    rng = np.random.default_rng(radius)
    codes = random_hashes(50)
    flip_masks = [
        sum(1 << int(b) for b in rng.permutation(64)[: radius + n % 2])
        for n in range(1500)
    ]
    queries = np.resize(codes, 1500) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ codes) <= radius)
    assert HammingIndex(codes, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("radius", [0, 2, 14])
def test_compact_hamming_index_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    codes = random_hashes(3000)
    flip_masks = [
        sum(1 << int(b) for b in rng.permutation(64)[: radius + n % 2])
        for n in range(300)
    ]
    queries = codes[:300] ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ codes) <= radius)
    actual = HammingIndex(codes, radius, compact=True).search(queries)
    assert actual == set(map(tuple, expected.tolist()))


def test_fingerprints_batches_of_variable_length_sequences():
    sequences = [
        random_hashes(size, seed) for seed, size in enumerate([1, 2, 12, 5] * 60)
    ]
    for batch in sequences, [*sequences, random_hashes(700)]:
        assert fingerprints(batch).tolist() == [
            reference_simhash(hashes) for hashes in batch
        ]


@pytest.fixture(scope="module")
def items():
    generator = ZipfTextGenerator()
    return [
        (n, f"Which of these is right? {generator.line(10 + 7 * n)}") for n in range(6)
    ]


def test_batched_report_matches_brute_force(spark, items):
    generator = ZipfTextGenerator(1)
    decontaminator = Decontaminator(size_tolerance=0, batch_items=3)
    records = [
        (
            n,
            f"{generator.line(70)} {generator.edited(items[n % 6][1], n // 6)} {generator.line(n % 4 * 9)}",
        )
        for n in range(48)
    ]
    shingles = {item_id: decontaminator.shingles(text) for item_id, text in items}
    doc_freq = Counter(
        shingle for hashes in shingles.values() for shingle in set(hashes)
    )

    def sum_idf(hashes):
        return sum(
            math.log1p(len(items) / doc_freq.get(shingle, 1)) for shingle in hashes
        )

    def fingerprint_windows(hashes, size):
        views = np.lib.stride_tricks.sliding_window_view(hashes, size)
        return [({*window}, reference_simhash(window)) for window in views]

    def find_best_matches(size=None):
        best = {}
        for (doc_id, text), (item_id, item) in product(records, shingles.items()):
            sides = (
                fingerprint_windows(hashes, size or len(item))
                for hashes in (decontaminator.shingles(text), item)
            )
            for (doc_window, doc_hash), (item_window, item_hash) in product(*sides):
                if (doc_hash ^ item_hash).bit_count() <= decontaminator.max_bits:
                    similarity = sum_idf(doc_window & item_window) / sum_idf(
                        doc_window | item_window
                    )
                    if similarity >= best.get(
                        (doc_id, item_id), decontaminator.min_similarity - 1e-12
                    ):
                        best[doc_id, item_id] = similarity
        return best

    full_matches = find_best_matches()
    expected = find_best_matches(12) | full_matches
    report = decontaminator.report(
        make_df(spark, records), make_df(spark, items, ITEM_SCHEMA)
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in report
        for match in row.matches
    }
    assert (
        actual == pytest.approx(expected) and 20 < len(full_matches) < len(actual) < 48
    )


def test_detects_contamination_at_any_offset_without_flagging_edge_cases(spark, items):
    generator = ZipfTextGenerator(2)
    item = items[5][1]
    words = item.split()
    contaminated = [
        (None, item.upper().replace(" ", "!! ")),
        (1, f"{generator.line(16_370)} {item} {generator.line(50_000)} {items[0][1]}"),
        (2, " ".join(words[:-6])),
        (3, f"{generator.line(30)}\n{generator.edited(item, 2)}"),
        (4, " ".join(words[:20])),
        (5, " ".join(words[20:40])),
    ]
    short_item_words = items[0][1].split()
    clean = [
        (6, None),
        (7, ""),
        (8, "one"),
        (9, "Which of these is right?"),
        (10, generator.line(900)),
        # Windows must not cross document boundaries.
        (11, " ".join([*generator.words(20), *short_item_words[:8]])),
        (12, " ".join([*short_item_words[8:], *generator.words(20)])),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*contaminated, contaminated[3], *clean, clean[-1]]),
        "matches",
        "leaks",
    )
    benchmark_df = make_df(
        spark, [*items, items[5], (7, None), (8, ""), (None, "one")], ITEM_SCHEMA
    )
    report_df = Decontaminator().report(docs, benchmark_df)
    assert collect_sorted_rows(report_df, "doc_id", "contaminated") == [
        *((doc_id, True) for doc_id, _ in contaminated),
        *((doc_id, False) for doc_id, _ in clean),
    ]
    assert collect_sorted_rows(report_df.filter("doc_id = 1"), "matches") == [
        ([(0, 1.0, 66_420), (5, 1.0, 16_370)],)
    ]
    retained_rows = collect_sorted_rows(Decontaminator().remove(docs, benchmark_df))
    assert retained_rows == [
        (*record, "clash", "clash") for record in [*clean, clean[-1]]
    ]


def test_detects_every_thirteen_word_excerpt_embedded_in_other_text(spark, items):
    generator = ZipfTextGenerator(3)
    words = items[5][1].split()
    records = [
        (
            n,
            " ".join(
                [*generator.words(40), *words[n : n + 13], *generator.words(n % 3 * 20)]
            ),
        )
        for n in range(len(words) - 12)
    ]
    report_df = Decontaminator().report(
        make_df(spark, records), make_df(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_rows(report_df, "doc_id", "matches") == [
        (n, [(5, 1.0, 40)]) for n, _ in records
    ]


def test_detects_contamination_after_line_deduplication(spark):
    generator = ZipfTextGenerator(4)
    lines = [generator.line(length) for length in (25, 15, 19)]
    records = [
        (n, "\n".join([generator.prose(3), *lines[:n], generator.prose(3)]))
        for n in range(4)
    ]
    docs = make_df(
        spark, collect_sorted_rows(LineDedup().deduplicate(make_df(spark, records)))
    )
    assert [
        sum(line in text for line in lines) for _, text in collect_sorted_rows(docs)
    ] == [0, 1, 1, 1]
    clean_df = Decontaminator().remove(
        docs, make_df(spark, [(0, "\n".join(lines))], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(0,)]


def test_ignores_long_template_shared_by_all_items(spark):
    generator = ZipfTextGenerator(5)
    template = generator.line(18)
    benchmark_df = make_df(
        spark, [(n, f"{template} {generator.line(30)}") for n in range(20)], ITEM_SCHEMA
    )
    docs = make_df(
        spark, [(1, f"{generator.line(40)} {template} {generator.line(40)}")]
    )
    assert collect_sorted_rows(
        Decontaminator().report(docs, benchmark_df), "contaminated"
    ) == [(False,)]


def test_empty_benchmark_flags_no_documents(spark):
    report_df = Decontaminator().report(
        make_df(spark, [(1, "some words here")]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(report_df) == [(1, False, 0.0, [])]
