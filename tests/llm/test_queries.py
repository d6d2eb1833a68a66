"""Test the built-in corpus jobs and the pipeline on sample and empty tables."""

import inspect
import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from folhinha.llm import queries
from folhinha.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows

JOBS = [
    job
    for _, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
]


def write_tables(spark, output_dir, **tables):
    for name, schema in SCHEMAS.items():
        make_df(spark, tables.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_classifiers_are_accurate_on_held_out_samples(
    spark, medium_folder, job, label, accuracy
):
    held_out_df = job(spark, medium_folder).where("held_out")
    predictions = collect_sorted_rows(
        held_out_df.join(read_table(spark, medium_folder, "labels"), "doc_id"),
        "predicted",
        label,
    )
    assert (
        sum(predicted == expected for predicted, expected in predictions)
        >= accuracy * len(predictions)
        > 50
    )


def test_default_url_filter_blocks_listed_words_with_few_false_positives(
    spark, medium_folder
):
    unmatched_df = queries.url_verdicts(spark, medium_folder).where("rule IS NULL")
    for host, verdict in collect_sorted_rows(unmatched_df, "host", "verdict"):
        assert verdict == "allow" or "-" in host
    assert ("block",) in collect_sorted_rows(unmatched_df, "verdict")


@pytest.mark.parametrize("job", [queries.deduplicated_lines, queries.curriculum_mix])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, small_folder, capsys, job
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        job(spark, small_folder).explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 3
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)
