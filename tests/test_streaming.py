"""Tests for streaming jobs with late data, duplicates, crashes and checkpoint loss."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from folhinha import Calendar, SavedTable, UnitCalendars
from folhinha.operators.specs import accepted_units
from folhinha.sources.inputs import SCHEMAS
from folhinha.streaming import calendars, entries, once
from folhinha.streaming.feeds import Feed
from tests.support import (
    list_data_files,
    make_input_df,
    collect_sorted_rows,
    settings,
    stopped_before_commit,
    stopped_while_switching,
)

SPEC = {"calendar_id": 1, "start_date": "2023-01-01", "as_of": datetime(2024, 6, 1)}


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def open_feed(spark, tmp_path):
    def open_feed(table_name):
        feed = Feed(
            spark,
            str(tmp_path / "inbox"),
            SCHEMAS[table_name],
            str(tmp_path / "checkpoint"),
        )
        return feed, lambda *records: feed.deliver(
            make_input_df(spark, table_name, records).coalesce(1)
        )

    return open_feed


def count_committed_batches(feed):
    return len(list(Path(feed.checkpoint, "commits").glob("[0-9]*")))


def entry(entry_id, day_of_november):
    defaults = {"calendar_id": 1, "account_id": 1, "amount_cents": 10}
    return defaults | {
        "entry_id": entry_id,
        "booked_at": datetime(2024, 11, day_of_november, 12),
    }


@pytest.mark.parametrize("stopped", [stopped_before_commit, stopped_while_switching])
def test_week_totals_count_entries_exactly_once_after_crash(
    spark, open_feed, target, stopped
):
    (feed, write_records), table = open_feed(
        "ledger_entries"
    ), entries.week_totals_table(spark, target)
    job = entries.keep_week_totals(feed.read(), Calendar(spark), table)
    write_records(entry(1, 14), entry(1, 14), entry(2, 15))
    feed.catch_up(job)
    write_records(entry(1, 14), entry(3, 13), entry(4, 16))
    with stopped(table):
        feed.catch_up(job)
    feed.catch_up(job)
    assert collect_sorted_rows(
        table.read(), "SemanaAnoIsoNum", "day_kind", "entry_count", "total_cents"
    ) == [
        (202446, "business", 2, 20),
        (202446, "holiday", 1, 10),
        (202446, "weekend", 1, 10),
    ]


@pytest.mark.parametrize(
    "stream", ["dated entries", "week totals", "streaks", "current periods"]
)
def test_no_data_loss_after_crash_with_new_files_and_new_checkpoint(
    spark, open_feed, target, stream
):
    specs_df = make_input_df(spark, "calendar_specs", [SPEC])
    empty_rule_dfs = (
        make_input_df(spark, name, []) for name in ("fixed_rules", "movable_rules")
    )
    unit_calendars = UnitCalendars.of(specs_df, *empty_rule_dfs)
    open_table, build_job, calendar = {
        "dated entries": (
            entries.dated_entries_table,
            entries.append_dated_entries,
            unit_calendars,
        ),
        "week totals": (
            entries.week_totals_table,
            entries.keep_week_totals,
            Calendar(spark),
        ),
        "streaks": (entries.streaks_table, entries.keep_streaks, Calendar(spark)),
        "current periods": (
            calendars.current_periods_table,
            calendars.keep_current_periods,
            unit_calendars.units,
        ),
    }[stream]
    feed, write_records = open_feed(
        "refresh_runs" if stream == "current periods" else "ledger_entries"
    )
    table = open_table(spark, target)
    job = build_job(feed.read(), calendar, table)

    def make_record(record_id):
        return entry(record_id, 14) | {
            "run_id": record_id,
            "run_at": datetime(2024, 11, 14),
        }

    write_records(make_record(1))
    feed.catch_up(job)
    write_records(make_record(2))
    with stopped_while_switching(table):
        feed.catch_up(job)
    write_records(make_record(3))
    replace(feed, checkpoint=f"{feed.checkpoint}-anew").catch_up(job)
    saved_rows = (row.asDict() for row in table.read().collect())
    assert (
        sum(row.get("entry_count", row.get("run_count", 1)) for row in saved_rows) == 3
    )


def test_small_batch_is_read_once_and_rewrites_one_partition(spark, open_feed, target):
    (feed, write_records), table = open_feed(
        "ledger_entries"
    ), entries.week_totals_table(spark, target)
    job = entries.keep_week_totals(feed.read(), Calendar(spark), table)
    write_records(
        *(
            entry(month, 1) | {"booked_at": datetime(2024, month, 1)}
            for month in range(1, 13)
        )
    )
    feed.catch_up(job)
    files_before = list_data_files(table)
    write_records(entry(20, 1), entry(21, 2))
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 2
    assert (len(files_before), len(files_before - list_data_files(table))) == (4, 1)


def test_late_file_with_old_modification_time_is_processed(spark, open_feed, target):
    (feed, write_records), table = open_feed(
        "ledger_entries"
    ), entries.week_totals_table(spark, target)
    job = entries.keep_week_totals(feed.read(), Calendar(spark), table)
    write_records(entry(1, 14))
    feed.catch_up(job)
    write_records(entry(2, 14))
    for path in Path(feed.inbox).rglob("*.parquet"):
        os.utime(path, (10**9, 10**9))
    feed.catch_up(job)
    assert collect_sorted_rows(table.read(), "entry_count") == [(2,)]


def test_checkpoint_loss_does_not_duplicate_entries(
    spark, open_feed, odd_folder, target
):
    (feed, write_records), table = open_feed(
        "ledger_entries"
    ), entries.dated_entries_table(spark, target)
    job = entries.append_dated_entries(
        feed.read(), UnitCalendars.read(spark, odd_folder), table
    )
    write_records(entry(1, 14))
    feed.catch_up(job)
    write_records(entry(2, 18))
    replace(feed, checkpoint=f"{feed.checkpoint}-anew").catch_up(job)
    assert collect_sorted_rows(table.read(), "entry_id") == [(1,), (2,)]


def test_late_entry_merges_streaks_across_non_business_days(spark, open_feed, target):
    (feed, write_records), table = open_feed("ledger_entries"), entries.streaks_table(
        spark, target
    )
    job = entries.keep_streaks(feed.read(), Calendar(spark), table)

    def collect_streaks():
        rows = collect_sorted_rows(
            table.read(), "first_day", "last_day", "business_days", "entry_count"
        )
        return [(first.day, last.day, *counts) for first, last, *counts in rows]

    write_records(entry(1, 5), entry(2, 13), entry(3, 18), entry(4, 19), entry(5, 28))
    feed.catch_up(job)
    assert collect_streaks() == [
        (5, 5, 1, 1),
        (13, 13, 1, 1),
        (18, 19, 2, 2),
        (28, 28, 1, 1),
    ]
    write_records(entry(6, 14), entry(7, 12), entry(8, 19), entry(4, 19), entry(9, 16))
    feed.catch_up(job)
    assert collect_streaks() == [(5, 5, 1, 1), (12, 19, 5, 6), (28, 28, 1, 1)]


def test_out_of_order_run_is_counted_without_rewinding_current_date(
    spark, open_feed, target
):
    feed, write_records = open_feed("refresh_runs")
    table = calendars.current_periods_table(spark, target)
    units_df = accepted_units(make_input_df(spark, "calendar_specs", [SPEC]))
    latest_run = {"run_id": 1, "calendar_id": 1, "run_at": datetime(2024, 12, 30)}
    write_records(latest_run)
    write_records(
        latest_run, {"run_id": 2, "calendar_id": 1, "run_at": datetime(1970, 1, 1)}
    )
    rate_limited_feed = replace(feed, batch_bytes=1)
    feed.catch_up(
        calendars.keep_current_periods(rate_limited_feed.read(), units_df, table)
    )
    assert count_committed_batches(feed) == 2
    assert collect_sorted_rows(table.read()) == [
        (1, 2, date(2024, 12, 30), date(2029, 12, 31), 202501, 202412, 202404)
    ]


def test_rule_edits_apply_by_event_time_not_arrival_order(spark, open_feed, target):
    def make_rule(rule_id, month, day):
        base_fields = {"rule_id": rule_id, "calendar_id": 1, "holiday_name": "Festa"}
        return base_fields | {"month_num": month, "day_num": day, "rule_order": rule_id}

    def make_edit(day, kind, rule):
        return rule | {
            "edit_id": day,
            "edit_kind": kind,
            "edited_at": datetime(2024, 5, day),
        }

    feed, write_records = open_feed("rule_edits")
    units_df = accepted_units(
        make_input_df(spark, "calendar_specs", [SPEC | {"future_years": 0}])
    )
    live_holidays = calendars.LiveHolidays(
        units_df, make_input_df(spark, "movable_rules", []), target
    )
    live_holidays.start_from(
        make_input_df(spark, "fixed_rules", [make_rule(1, 2, 29), make_rule(2, 6, 1)])
    )
    assert collect_sorted_rows(live_holidays.holidays.read(), "Data") == [
        (date(2023, 6, 1),),
        (date(2024, 6, 1),),
    ]

    write_records(make_edit(9, "drop", make_rule(2, None, None)))
    with stopped_before_commit(live_holidays.versions):
        feed.catch_up(live_holidays.follow(feed.read()))
    write_records(make_edit(3, "put", make_rule(2, 7, 7)))
    feed.catch_up(live_holidays.follow(feed.read()))
    assert collect_sorted_rows(live_holidays.holidays.read(), "Data") == [
        (date(2024, 2, 29),)
    ]


def test_extreme_ids_apply_exactly_once_and_lookups_prune_by_id_range(
    spark, open_feed, target
):
    ids = [-(2**63), -65, -1, 0, 2**24, 2**36, 2**63 - 1]
    (feed, write_records), table = open_feed("refresh_runs"), SavedTable(spark, target)
    job = once.apply_exactly_once(
        feed.read(), "run_id", table, lambda new_df, txn: txn.append(table, new_df)
    )
    for incoming_ids in (ids[::2], ids * 2):
        write_records(*({"run_id": run_id} for run_id in incoming_ids))
        feed.catch_up(job)
    assert collect_sorted_rows(table.read(), "run_id") == [(run_id,) for run_id in ids]
    assert collect_sorted_rows(
        once.seen_ids_table(table).read(near=spark.range(1, 2).toDF("id_range"))
    ) == [(2**24, 1)]


def test_small_batch_reassigns_holiday_between_two_of_many_units(
    spark, open_feed, target
):
    def make_rule(rule_id, unit_id):
        base_fields = {
            "rule_id": rule_id,
            "calendar_id": unit_id,
            "holiday_name": f"Festa {rule_id}",
        }
        return base_fields | {"month_num": 6, "day_num": 1, "rule_order": 1}

    feed, write_records = open_feed("rule_edits")
    specs = (
        SPEC | {"calendar_id": unit_id, "future_years": 0} for unit_id in range(5000)
    )
    units_df = accepted_units(make_input_df(spark, "calendar_specs", specs))
    live_holidays = calendars.LiveHolidays(
        units_df, make_input_df(spark, "movable_rules", []), target
    )
    live_holidays.start_from(
        make_input_df(spark, "fixed_rules", (make_rule(n, n) for n in range(5000)))
    )
    write_records(
        make_rule(1, 2)
        | {"edit_id": 1, "edit_kind": "put", "edited_at": datetime(2024, 5, 1)}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        feed.catch_up(live_holidays.follow(feed.read()))
    current_year_df = live_holidays.holidays.read().filter("Ano = 2024")
    assert current_year_df.count() == 5000
    assert collect_sorted_rows(
        current_year_df.filter("calendar_id < 3"), "calendar_id", "Feriado"
    ) == [
        (0, "Festa 0"),
        (2, "Festa 1"),
        (2, "Festa 2"),
    ]
