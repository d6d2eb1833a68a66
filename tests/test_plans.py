"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    repeat,
    spark_partition_id,
    when,
)

from folhinha.plans.joins import lookup_join, size_aware_lookup_join, salted_join
from folhinha.plans.lineage import materialize, new_scratch_path
from folhinha.plans.reducing import deduplicate_by_id
from folhinha.registry import discover_queries
from folhinha.sources.saved_table import SavedTable
from folhinha.streaming.feeds import backfill
from folhinha.streaming.once import apply_exactly_once
from tests.support import collect_sorted_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def explain(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan(spark, small_folder, explain):
    return lambda name: explain(discover_queries()[name](spark, small_folder))


def get_shuffled_columns(plan_text):
    """Return the set of input column names for each shuffle in a formatted plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "name",
    [
        "attach_calendar",
        "entry_holiday_flags",
        "roll_due_dates",
        "business_hours_elapsed",
    ],
)
def test_single_calendar_lookup_avoids_shuffles_and_python_udfs(spark, plan, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(name)
    assert not get_shuffled_columns(plan_text)
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name",
    ["conform_to_model", "business_day_index", "localized_day_names", "date_spine"],
)
def test_generated_days_are_never_shuffled(plan, name):
    shuffles = get_shuffled_columns(plan(name))
    assert shuffles and not any("Data" in columns for columns in shuffles)


@pytest.mark.parametrize("name", ["attach_own_calendar", "add_business_days"])
def test_unit_calendar_join_shuffles_facts_once_with_salt(spark, plan, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(name)
    (fact_columns,) = [
        columns for columns in get_shuffled_columns(plan_text) if "entry_id" in columns
    ]
    assert "_salt" in fact_columns
    assert "BroadcastExchange" not in plan_text and "memo" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["summarize_by_calendar", "dense_daily_totals", "rolling_business_day_totals"],
)
def test_reports_prune_columns_and_aggregate_before_shuffle(plan, name):
    plan_text = plan(name)
    assert "amount_cents" in plan_text and "memo" not in plan_text
    assert not any(
        "amount_cents" in columns for columns in get_shuffled_columns(plan_text)
    )


def test_top_accounts_applies_partial_limit_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 3, Partial", plan("top_accounts_per_fiscal_quarter")
    )


def test_lookup_join_broadcasts_only_small_dimensions(spark, explain):
    facts_df = spark.range(10_000_000)
    assert "BroadcastHashJoin" in explain(
        lookup_join(facts_df, spark.range(100), ["id"])
    )
    assert "Broadcast" not in explain(lookup_join(facts_df, spark.range(10**9), ["id"]))


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_skewed_key_across_partitions(spark, hot_key):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 1000)
    facts_df = spark.range(96_000, numPartitions=16).select(join_key.alias("key"))
    dimension_df = spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, spark_conf):
        joined_df = salted_join(facts_df, dimension_df, ["key"])
        partition_counts = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_counts)[0] < 96_000 / 6
    expected_df = (
        facts_df.join(dimension_df, "key", "left").groupBy("key", "value").count()
    )
    assert collect_sorted_rows(
        joined_df.groupBy("key", "value").count()
    ) == collect_sorted_rows(expected_df)


def test_salted_join_matches_int_and_bigint_keys(spark):
    facts_df = spark.range(8000, numPartitions=8).selectExpr("int(id % 2) AS id")
    assert salted_join(facts_df, spark.range(2), ["id"], "inner").count() == 8000


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "anything")


def test_broadcast_decision_uses_uncompressed_size(spark, explain):
    def explain_join(text_length):
        dimension_df = materialize(
            spark.range(1000).withColumn("text", repeat(lit("a"), text_length)), "wide"
        )
        return explain(
            size_aware_lookup_join(
                spark.range(10), dimension_df, ["id"], octet_length("text")
            )
        )

    assert "BroadcastHashJoin" in explain_join(100) and "Broadcast" not in explain_join(
        100_000
    )


def test_facts_are_not_shuffled_when_unit_count_is_small(plan):
    for name in ("attach_own_calendar", "add_business_days", "business_days_between"):
        assert not any(
            {"entry_id", "range_id"} & columns
            for columns in get_shuffled_columns(plan(name))
        )


@pytest.mark.parametrize(
    "name", ["target_vs_actual", "current_period_scorecard", "business_day_pace"]
)
def test_unit_reports_do_not_shuffle_raw_entries_with_broadcast_disabled(
    spark, plan, name
):
    with settings(spark, NO_BROADCAST_CONF):
        shuffles = get_shuffled_columns(plan(name))
    entry_shuffles = (
        columns for columns in shuffles if not {"month_start", "month_key"} & columns
    )
    assert not any(
        {"amount_cents", "booked_at"} & columns for columns in entry_shuffles
    )


def test_saved_filter_totals_uses_salted_join(plan):
    (filter_columns,) = [
        s for s in get_shuffled_columns(plan("saved_filter_totals")) if "filter_id" in s
    ]
    assert "_salt" in filter_columns


def test_deduplication_shuffles_only_duplicated_rows(spark, explain):
    ledger_df = spark.range(1010).selectExpr(
        "id % 1000 AS id", "string(id % 1000) AS memo"
    )
    with settings(spark, NO_BROADCAST_CONF):
        deduplicated_df = deduplicate_by_id(ledger_df, "id")
        assert re.search(
            r"Union \(\d+\)\n +:- BroadcastHashJoin LeftAnti", explain(deduplicated_df)
        )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        ledger_df.distinct()
    )


def test_micro_batch_is_partitioned_only_by_id(spark, tmp_path, explain):
    history_path = f"{tmp_path}/history"
    table = SavedTable(spark, f"{tmp_path}/table")
    plans = []
    spark.range(100, numPartitions=1).selectExpr("id", "-id AS cents").write.parquet(
        history_path
    )

    def build_job(feed):
        return apply_exactly_once(
            feed, "id", table, lambda batch_df, _: plans.append(explain(batch_df))
        )

    backfill(spark, history_path, "id BIGINT, cents BIGINT", build_job, runs=2)
    partition_keys = re.findall(r"hashpartitioning\(([^)]*)\)", plans[-1])
    assert partition_keys and not any("cents" in key for key in partition_keys)
