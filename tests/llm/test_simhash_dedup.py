"""Test SimHash deduplication against a reference fingerprint and brute-force pairwise matching."""

import random
import re
from unittest.mock import patch

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from folhinha.llm import frames
from folhinha.llm.blocking import to_signed_int64
from folhinha.llm.simhash_dedup import SimHashDedup
from tests.llm.corpus import (
    ZipfTextGenerator,
    brute_force_components,
    make_df,
    count_text_shuffles,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near(a, b):
    return (a ^ b).bit_count() <= 3


@pytest.fixture(scope="module")
def records():
    generator = ZipfTextGenerator()
    base_text = generator.line(400)
    unrelated_text = generator.line(50)
    texts = [generator.edited(base_text, n % 4) for n in range(40)] + [
        generator.line(9) for _ in range(20)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "two words",
        "É",
        "é",
        generator.line(60_000),
        unrelated_text,
    ]
    rows = list(enumerate(texts + edge_cases, -5))
    return rows + [
        rows[0],
        (None, unrelated_text),
        (None, "no id at all"),
        (0, "an id twice"),
    ]


@given(st.text(st.sampled_from("aAÉé \t\n\x0b\x1c\xa0😀")))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert SimHashDedup().fingerprint(text) == to_signed_int64(reference_simhash(text))


def test_groups_match_brute_force_with_broadcast_disabled(spark, records):
    fingerprints = [reference_simhash(text) for _, text in records]
    groups = brute_force_components(fingerprints, near)

    def get_min_doc_id(group):
        ids = (
            doc_id
            for (doc_id, _), doc_group in zip(records, groups)
            if doc_group == group
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (row[0], to_signed_int64(fp), get_min_doc_id(g))
        for row, fp, g in zip(records, fingerprints, groups)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, records), "fingerprint", "document", "component_id"
    )
    with patch.object(frames, "BROADCAST_ROWS", 0):
        actual = collect_sorted_rows(SimHashDedup(tile_rows=4).groups(docs_df))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len(set(groups)) < len(set(fingerprints))


@pytest.mark.parametrize(("segment_bits", "max_bits"), [(2, 3), (4, 5), (8, 1)])
def test_grid_join_components_match_brute_force(spark, segment_bits, max_bits):
    rng = random.Random(segment_bits)
    fingerprints = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))}
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), max_bits + n % 2))
        for n in range(999)
    )
    fingerprints = sorted(
        fingerprints | {fp ^ mask for fp, mask in zip(fingerprints, flip_masks)}
    )
    dedup = SimHashDedup(max_bits=max_bits, segment_bits=segment_bits, tile_rows=16)
    fingerprints_df = make_df(
        spark, ((to_signed_int64(fp),) for fp in fingerprints), "fingerprint BIGINT"
    )
    edges = {
        frozenset(pair) for pair in collect_sorted_rows(dedup.links(fingerprints_df))
    }
    actual = brute_force_components(
        fingerprints,
        lambda a, b: frozenset((to_signed_int64(a), to_signed_int64(b))) in edges,
    )
    assert actual == brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_bits
    )

    for fingerprint, embedding in collect_sorted_rows(
        fingerprints_df, "fingerprint", dedup.embed(col("fingerprint"))
    ):
        for start in range(0, 64, segment_bits):
            embedded_segment, original_segment = (
                (bits >> start) % 2**segment_bits for bits in (embedding, fingerprint)
            )
            assert embedded_segment == 2 ** original_segment.bit_count() - 1


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    records = [
        (2, "a b c"),
        (1, "A b c"),
        (1, "A b c"),
        (None, "a b c"),
        (3, None),
        (4, ""),
        (5, "x"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, records), "row", "a.b")
    deduped_df = SimHashDedup().deduplicate(docs_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            deduped_df.columns == docs_df.columns
            and count_text_shuffles(deduped_df) == 1
        )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, "A b c"),
        (3, None),
        (5, "x"),
    ]
