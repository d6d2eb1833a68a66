"""Tests for connected components, pigeonhole masks, tiling and tokenization."""

import itertools
import random
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from folhinha.llm import queries
from folhinha.llm.blocking import pigeonhole_masks, replicate_to_tiles
from folhinha.llm.chat_windows import ChatFormatter
from folhinha.llm.components import connected_components, merge_roots
from folhinha.llm.frames import sample_labelled_docs
from folhinha.llm.words import normalized_token_spans, normalized_tokens
from tests.llm.corpus import brute_force_components, make_df
from tests.support import collect_sorted_rows


def test_connected_components_finds_long_path_star_and_cycle(spark):
    nodes = random.Random(0).sample(range(-(10**9), 10**9), 400)
    path = nodes[:100]
    star = nodes[100:397]
    cycle = nodes[397:]
    edges = [
        *itertools.pairwise(path),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    actual = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges * 2, "a BIGINT, b BIGINT"))
    ):
        actual[component].add(node)
    assert actual == {min(group): set(group) for group in (path, star, cycle)}


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_merge_roots_assigns_lowest_index_in_each_component(edges):
    roots = np.arange(20)
    merge_roots(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == brute_force_components(
        range(20), lambda a, b: {(a, b), (b, a)} & set(edges)
    )


@pytest.mark.parametrize("size", [10, 10**8, 10**12])
def test_pigeonhole_masks_tolerate_three_bit_flips(size):
    def make_blocks(count):
        return [
            sum(1 << bit for bit in range(offset, 64, count)) for offset in range(count)
        ]

    masks = pigeonhole_masks(3, size, make_blocks)
    for bits in itertools.combinations(range(0, 64, 3), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
    assert size / 2 ** min(mask.bit_count() for mask in masks) < 1000


def test_tiles_split_skewed_cell_and_cover_each_pair_once(spark):
    members_df = spark.range(90).selectExpr("id", "if(id < 80, 0, id % 2 + 1) AS cell")
    tiles = defaultdict(list)
    for tile, member, side in collect_sorted_rows(
        replicate_to_tiles(members_df, "id", 10), "tile", "id", "side"
    ):
        tiles[tile].append((member, side))
    pair_counts = Counter(
        (a, b)
        for tile in tiles.values()
        for (a, side_a), (b, side_b) in itertools.combinations(tile, 2)
        if side_a + side_b == 0
    )
    cells = (range(80), range(80, 90, 2), range(81, 90, 2))
    assert pair_counts == Counter(
        pair for cell in cells for pair in itertools.combinations(cell, 2)
    )
    assert max(map(len, tiles.values())) < 40


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = make_df(spark, [(None, "x"), *((n, str(n)) for n in range(30))])
    invalid_labels = [(None, 1), (0, None), (1, 0), (1, 1), (2, 7)]
    labels_df = make_df(
        spark,
        invalid_labels + [(n, n % 2) for n in range(3, 30)] * 2,
        "doc_id BIGINT, label INT",
    )
    assert collect_sorted_rows(
        sample_labelled_docs(docs, labels_df, 100), "doc_id"
    ) == [(n,) for n in range(3, 30)]
    assert sample_labelled_docs(docs, labels_df, 5).count() == 5


def test_operators_unpickle_on_executors_without_the_library(tmp_path):
    operators = (
        ChatFormatter,
        queries.Decontaminator,
        queries.PitmanYorScorer,
        queries.SimHashDedup,
    )
    pickled = cloudpickle.dumps(
        [*operators, queries.EmbeddingDedup, queries.QualityClassifier]
    )
    script = "import pickle, sys; sys.modules['folhinha'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_token_spans_match_tokens_for_unicode_text():
    characters = (chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000)
    text = " ".join(f"{character} a{character}b" for character in characters)
    span_tokens = [
        text[start:end].casefold().encode()
        for start, end in normalized_token_spans(text)
    ]
    assert span_tokens == normalized_tokens(text)
