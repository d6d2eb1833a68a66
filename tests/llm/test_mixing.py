"""Test curriculum targets, sampling and ordering against local reference implementations."""

from collections import Counter

import numpy as np
import pytest

from folhinha.llm import recipe
from folhinha.llm.mixing import Curriculum
from tests.llm.corpus import make_df, count_text_shuffles, with_conflicting_columns
from tests.support import collect_sorted_rows, settings

SCHEMA = "doc_id BIGINT, source STRING, text STRING"
SCHEDULE_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"

# In code point order. The second and fourth sources hit the epoch cap, one only after the other does.
DOCUMENTS_BY_SOURCE = {"Z": 600, "a": 51, "b": 300, "é": 2, None: 150}


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source for source in sizes if weights[source] * scale > 3 * sizes[source]
        }
        if over_cap == capped:
            return {
                s: 3 * sizes[s] if s in capped else weights[s] * scale for s in sizes
            }
        capped = over_cap


@pytest.fixture(scope="module")
def records():
    sources = [
        source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
    ]
    base_records = [
        (n, source, "w\xa0w\t" * (5 + n % 11)) for n, source in enumerate(sources)
    ]
    return base_records + [
        base_records[0],
        (-1, "a", None),
        (-2, "a", " "),
        (None, "b", "no id"),
    ]


@pytest.fixture(scope="module")
def docs(spark, records):
    return with_conflicting_columns(
        make_df(spark, records, SCHEMA), "size", "target", "position", "row"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return Curriculum(stretch_rows=16).plan(docs, recipe.assign_source_schedules(docs))


def test_sampled_sizes_are_within_half_a_document_of_capped_targets(mix, records):
    source_by_doc = {doc_id: source for doc_id, source, _ in records}
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    usage = mix.usage().collect()
    for row in usage:
        sizes[source_by_doc[row.doc_id]] += row["size"]
        sampled_sizes[source_by_doc[row.doc_id]] += row.taken
        targets[source_by_doc[row.doc_id]] = row.target
        assert row.taken in {row["size"] * epochs for epochs in range(4)}
    assert len(usage) == len(source_by_doc)
    assert all(row.source_size == sizes[source_by_doc[row.doc_id]] for row in usage)
    assert {row["size"] for row in usage if row.doc_id in (0, -1, -2, None)} == {
        5,
        0,
        2,
    }
    weights = dict(zip(DOCUMENTS_BY_SOURCE, [5, 2, 1, 5, 2]))
    assert targets == pytest.approx(reference_targets(sizes, weights))
    assert targets["a"] == sampled_sizes["a"] == 3 * sizes["a"]
    assert all(
        abs(sampled_sizes[source] - target) <= 7.5 for source, target in targets.items()
    )


def test_prefers_document_that_fits_target_over_oversized_ones(spark):
    sizes = [1000] * 9 + [100]
    docs = make_df(
        spark, ((n, "a", "word " * size) for n, size in enumerate(sizes)), SCHEMA
    )
    usage_df = (
        Curriculum(scale=110 / sum(sizes))
        .plan(docs, recipe.assign_source_schedules(docs))
        .usage()
    )
    assert collect_sorted_rows(usage_df.where("taken > 0"), "doc_id", "taken") == [
        (9, 100)
    ]


def test_output_order_follows_each_source_schedule(mix, docs):
    ordered_pdf = mix.arrange(docs).toPandas()
    ordered_pdf["words"] = ordered_pdf["text"].str.count(r"[^ \t]+")
    assert ordered_pdf["position"].is_monotonic_increasing and set(
        ordered_pdf["size"]
    ) == {"clash"}
    assert (ordered_pdf["words"].cumsum() - ordered_pdf["position"]).abs().max() < 50
    progress_grid = np.linspace(0, 1, 10_001)
    for source, schedule in zip(("Z", "a", "b"), recipe.SCHEDULES):
        source_pdf = ordered_pdf[ordered_pdf["source"] == source]
        cum_weights = np.interp(progress_grid, [0, 0.5, 1], schedule).cumsum()
        expected_words = (
            np.interp(
                source_pdf["progress"], progress_grid, cum_weights / cum_weights[-1]
            )
            * source_pdf["words"].sum()
        )
        assert np.abs(source_pdf["words"].cumsum() - expected_words).max() < 16
        assert source_pdf["epoch"].is_monotonic_increasing


def test_text_is_shuffled_once_for_join_and_once_for_sort(spark, mix, docs):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_text_shuffles(mix.arrange(docs)) == 2


def test_mix_is_independent_of_partitioning_and_stretch_rows(mix, docs):
    repartitioned_mix = Curriculum().plan(
        docs.repartition(3), recipe.assign_source_schedules(docs)
    )
    assert collect_sorted_rows(repartitioned_mix.usage()) == collect_sorted_rows(
        mix.usage()
    )


def test_source_can_start_late_or_be_excluded(spark):
    docs = make_df(
        spark,
        ((n, "abc"[n % 3], "word " * (1 + n // 89 * 50_000)) for n in range(90)),
        SCHEMA,
    )
    schedules_df = make_df(
        spark, [("a", [1.0, 1.0, 1.0]), ("b", [0.0, 0.0, 4.0])], SCHEDULE_SCHEMA
    )
    ordered_df = Curriculum(max_epochs=1).plan(docs, schedules_df).arrange(docs)
    source_starts = collect_sorted_rows(
        ordered_df.groupBy("source").agg({"progress": "min"})
    )
    assert [(source, start > 0.5) for source, start in source_starts] == [
        ("a", False),
        ("b", True),
    ]


@pytest.mark.parametrize(
    "weights", [[1.0], [1.0, -1.0], [1.0, None], [1.0, 1.0, 1.0], None]
)
def test_rejects_invalid_schedule(spark, weights):
    schedules_df = make_df(spark, [("a", [1.0, 1.0]), ("b", weights)], SCHEDULE_SCHEMA)
    with pytest.raises(ValueError, match="one schedule"):
        Curriculum().plan(make_df(spark, [], SCHEMA), schedules_df)
