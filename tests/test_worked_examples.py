"""Compare every report, schedule and audit with hand-computed or plain Python reference results.

Each function decorated with ``@definition`` is named after a query and produces its expected rows.
"""

from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timezone
from itertools import count, groupby, takewhile
from statistics import fmean
from zoneinfo import ZoneInfo

import pytest
from dateutil.easter import easter
from dateutil.relativedelta import relativedelta

from folhinha.registry import discover_queries
from folhinha.spec import PORTUGUESE
from tests.small_company import (
    DATED_ENTRIES,
    ONE_DAY,
    ENTRIES,
    BUSINESS_DAYS,
    RANGES,
    TABLES,
    TARGETS,
    UNITS,
    sum_cents,
    days,
    get_fiscal_period,
    group_by,
    is_open,
    dates_in_month,
    month_key,
    month_start,
    safe_divide,
    standard_holiday,
    count_and_sum,
)
from tests.support import write_inputs

DEFINITIONS = {}
ENTRIES_WITH_ACCOUNT = [entry for entry in DATED_ENTRIES if entry.account_id]
ENTRIES_BY_ACCOUNT = group_by(ENTRIES_WITH_ACCOUNT, lambda e: e.account_id)
CLOSED_RANGES = [r for r in RANGES if r.end_date and r.start_date <= r.end_date]


def definition(expected_rows):
    DEFINITIONS[expected_rows.__name__] = expected_rows
    return expected_rows


def between(entries, start_date, end_date):
    return [entry for entry in entries if start_date <= entry.day <= end_date]


def roll_forward_to_business_day(day):
    return BUSINESS_DAYS[bisect_left(BUSINESS_DAYS, day)]


def get_period_starts(day):
    quarter_start = month_start(day, -((day.month - 1) % 3))
    return (
        day,
        day - day.weekday() * ONE_DAY,
        month_start(day),
        quarter_start,
        date(day.year, 1, 1),
    )


def sum_cents_or_none(groups, key):
    return sum_cents(groups[key]) if key in groups else None


@definition
def business_days_between():
    for r in RANGES:
        unit = UNITS.get(r.calendar_id)
        if (
            r in CLOSED_RANGES
            and unit
            and r.start_date in unit.span
            and r.end_date in unit.span
        ):
            dates = days(r.start_date, r.end_date)
            business_days = len({*dates} & {*unit.open_days})
            weekend_days = sum(d.weekday() > 4 for d in dates)
            yield r.range_id, len(dates), business_days, weekend_days, len(
                dates
            ) - business_days - weekend_days
        else:
            yield r.range_id, None, None, None, None


@definition
def add_business_days():
    for e in ENTRIES:
        unit, candidates = UNITS.get(e.calendar_id), []
        if unit and e.day in unit.span and e.term_days is not None:
            later = [
                day
                for day in unit.open_days
                if day >= e.day + ONE_DAY * bool(e.term_days)
            ]
            earlier = [day for day in reversed(unit.open_days) if day < e.day]
            candidates = (earlier if e.term_days < 0 else later)[
                max(abs(e.term_days) - 1, 0) :
            ]
        yield (
            (e.entry_id, candidates[0], (candidates[0] - e.day).days)
            if candidates
            else (e.entry_id, None, None)
        )


@definition
def maturity_ladder():
    for unit in UNITS.values():

        def get_maturity_bucket(e):
            due_index = bisect_left(unit.open_days, e.day + e.term_days * ONE_DAY)
            days_to_maturity = due_index - bisect_right(unit.open_days, unit.today) + 1
            return (
                max(n for n in (1, 6, 22, 64) if n <= days_to_maturity)
                if unit.open_days[due_index:]
                else None
            )

        deduplicated = {e.entry_id: e for e in unit.entries if e.term_days}.values()
        outstanding = (
            e
            for e in deduplicated
            if e.day <= unit.today < e.day + e.term_days * ONE_DAY
        )
        yield from (
            (unit.id, key, *count_and_sum(group))
            for key, group in group_by(outstanding, get_maturity_bucket).items()
        )


@definition
def roll_due_dates():
    for e in ENTRIES:
        if e.day is None or e.term_days is None:
            yield e.entry_id, None, None, None, None
            continue
        due_date = e.day + e.term_days * ONE_DAY
        following = roll_forward_to_business_day(due_date)
        preceding = BUSINESS_DAYS[bisect_right(BUSINESS_DAYS, due_date) - 1]
        yield e.entry_id, due_date, following, preceding, (
            following if following.month == due_date.month else preceding
        )


@definition
def business_hours_elapsed():
    def get_business_seconds(e, day):
        start = max(e.booked_at, datetime.combine(day, time(9)))
        return max(
            (
                min(e.received_at, datetime.combine(day, time(18))) - start
            ).total_seconds(),
            0,
        )

    for e in ENTRIES:
        dates = (
            e.day and e.booked_at <= e.received_at and days(e.day, e.received_at.date())
        )
        yield e.entry_id, (
            sum(get_business_seconds(e, day) for day in dates if is_open(day))
            if dates
            else None
        )


@definition
def ship_lead_business_days():
    # 10 April 1998 was Good Friday, and 21 April is a holiday.
    return [
        ("1998-1999", "HIGH", 2, 0, (1 + 7) / 2, 7),
        ("1997-1998", None, 1, 1, None, None),
    ]


@definition
def monthly_billing_schedule():
    for r in RANGES:
        billing_dates = (r.start_date + relativedelta(months=n) for n in count())
        for n, day in enumerate(
            takewhile((r.end_date or date(2024, 10, 15)).__ge__, billing_dates), 1
        ):
            yield r.range_id, n, day, roll_forward_to_business_day(
                day
            ), get_fiscal_period(roll_forward_to_business_day(day))[0]


@definition
def prorate_ranges_by_month():
    for r in (r for r in CLOSED_RANGES if r.amount_cents):
        dates = days(r.start_date, r.end_date)
        for month, month_dates in group_by(dates, month_key).items():
            prorated = r.amount_cents * len(month_dates) / len(dates)
            yield r.range_id, month, get_fiscal_period(month_dates[0])[0], len(
                month_dates
            ), prorated, pytest.approx(prorated, abs=1)


@definition
def merge_ranges_over_days_off():
    for account_id, ranges in group_by(CLOSED_RANGES, lambda r: r.account_id).items():
        merged = []
        for r in sorted(ranges, key=lambda r: r.start_date) if account_id else ():
            if not merged or any(
                map(is_open, days(merged[-1][1] + ONE_DAY, r.start_date - ONE_DAY))
            ):
                merged.append((r.start_date, r.end_date, 0))
            merged[-1] = (
                merged[-1][0],
                max(merged[-1][1], r.end_date),
                merged[-1][2] + 1,
            )
        yield from (
            (account_id, *interval, sum(map(is_open, days(*interval[:2]))))
            for interval in merged
        )


@definition
def active_ranges_per_day():
    for unit in UNITS.values():
        ranges = [r for r in RANGES if r.calendar_id == unit.id]
        ranges = [r for r in ranges if r.start_date <= (r.end_date or date.max)]
        for day in unit.span:
            active = [
                r for r in ranges if r.start_date <= day <= (r.end_date or date.max)
            ]
            start_end_counts = sum(r.start_date == day for r in ranges), sum(
                r.end_date == day for r in ranges
            )
            account_ids = {r.account_id for r in active} - {None}
            yield unit.id, day, day in unit.open_days, *start_end_counts, len(
                active
            ), len(account_ids)


@definition
def spread_month_targets():
    for target_id, (unit_id, month, amount) in list(enumerate(TARGETS))[1:4]:
        business_days = [
            day for day in UNITS[unit_id].open_days if month_key(day) == month
        ]
        daily_target = amount / len(business_days)
        yield from (
            (
                unit_id,
                day,
                target_id,
                len(business_days),
                daily_target,
                pytest.approx(daily_target, abs=1),
            )
            for day in business_days
        )


@definition
def validate_date_tables():
    checks = {"null_key": 1, "duplicate_key": 2, "missing_day": 3, "ambiguous_label": 1}
    return [(1, *check) for check in checks.items()]


@definition
def as_written_differences():
    for unit in UNITS.values():

        def get_legacy_differences(day):
            return (
                day.weekday() in (4, 6),
                bool(standard_holiday(day)) != bool(standard_holiday(day, legacy=True)),
                is_open(day) != is_open(day, legacy=True),
                day.isocalendar().year != day.year,
                unit.fiscal_month == 1 or day.month < unit.fiscal_month,
                (standard_holiday(day, legacy=True) or "").count(" / "),
            )

        for year, dates in group_by(unit.span, lambda day: day.year).items():
            yield unit.id, year, len(dates), *map(
                sum, zip(*map(get_legacy_differences, dates))
            )


@definition
def as_written_restatement():
    def get_group_key(e):
        return (
            e.calendar_id,
            month_key(e.day),
            is_open(e.day, legacy=True),
            is_open(e.day),
        )

    return [
        (*key, *count_and_sum(group))
        for key, group in group_by(DATED_ENTRIES, get_group_key).items()
    ]


@definition
def rule_edit_impact():
    for year in (2022, 2023, 2024):
        old_date = date(year, 10, 3)
        new_date = date(year, 10, 5)
        yield 1, old_date, "Feira", None, 0, 1, *count_and_sum(
            between(UNITS[1].entries, old_date, old_date)
        )
        yield 1, new_date, None, "Feira", year < 2024, 0, *count_and_sum(
            between(UNITS[1].entries, new_date, new_date)
        )


@definition
def calendar_coverage_audit():
    def get_coverage_key(e):
        if e.calendar_id not in UNITS or not e.day:
            return e.calendar_id, {9: "no_spec", 3: "rejected_spec"}.get(
                e.calendar_id, "no_date"
            )
        return e.calendar_id, (
            "before" if e.day < UNITS[e.calendar_id].first_day else "covered"
        )

    for key, group in group_by(ENTRIES, get_coverage_key).items():
        dates = {e.day for e in group} - {None}
        yield *key, *count_and_sum(group), min(dates, default=None), max(
            dates, default=None
        ), len(dates)


@definition
def silent_business_days():
    for unit in UNITS.values():
        active_days = {e.day for e in unit.entries}
        business_days = (
            day for day in unit.open_days if min(active_days) <= day <= max(active_days)
        )
        gaps = (
            [*run]
            for has_entry, run in groupby(business_days, active_days.__contains__)
            if not has_entry
        )
        yield from ((unit.id, gap[0], gap[-1], len(gap)) for gap in gaps)


@definition
def late_entries_after_close():
    for key, group in group_by(
        DATED_ENTRIES, lambda e: (e.calendar_id, month_key(e.day))
    ).items():
        close_date = BUSINESS_DAYS[
            bisect_left(BUSINESS_DAYS, month_start(group[0].day, 1)) + 4
        ]
        deduplicated = list({e.entry_id: e for e in group}.values())
        yield *key, close_date, *count_and_sum(deduplicated), *count_and_sum(
            [e for e in deduplicated if e.received_at.date() > close_date]
        )


@definition
def calendar_staleness():
    # The calendar was built on Thursday 28 March and Wednesday 3 April.
    # The as-of date is Saturday 6 April.
    return [(2, 202403, 4, 3, 1, 0, 3), (2, 202404, 6, 5, 4, 2, 5)]


@definition
def orders_by_fiscal_quarter():
    fiscal_q1 = ("1998-1999", "T1")
    return [
        (*fiscal_q1, 1, 1, 10.5),
        (*fiscal_q1, 0, 1, 1.0),
        ("1997-1998", "T4", 1, 1, 2.0),
    ]


@definition
def summarize_by_calendar():
    def get_group_key(e):
        if not e.day:
            return *[None] * 5, e.channel
        (year, _, month), weekday = get_fiscal_period(e.day), e.day.isoweekday()
        labels_and_sort_keys = (
            PORTUGUESE.months[e.day.month - 1],
            month,
            PORTUGUESE.weekdays[weekday - 1],
            weekday,
        )
        return year, *labels_and_sort_keys, e.channel

    for key, group in group_by(ENTRIES, get_group_key).items():
        yield *key, *count_and_sum(group), sum(e.quantity or 0 for e in group)


@definition
def saved_filter_totals():
    filters = [
        (UNITS[1], lambda day: month_key(day) == 202410),
        (UNITS[1], lambda day: (day.month, day.day) == (10, 3)),
        (UNITS[2], lambda day: day.weekday() == 6),
    ]
    for filter_id, (unit, predicate) in enumerate(filters):
        matched = [e for e in unit.entries if predicate(e.day)]
        yield filter_id, "ok", sum(map(predicate, unit.span)), *count_and_sum(matched)
    for filter_id, status in enumerate(("no_days", "unknown_column", "no_calendar"), 3):
        yield filter_id, status, 0, 0, 0


@definition
def dense_daily_totals():
    for unit in UNITS.values():
        for day in days(unit.first_day, unit.today):
            last_active_day = max(
                (e.day for e in unit.entries if e.day <= day), default=None
            )
            day_entries = between(unit.entries, day, day)
            yield unit.id, day, day in unit.open_days, *count_and_sum(
                day_entries
            ), last_active_day


@definition
def local_day_totals():
    for unit in UNITS.values():

        def get_local_date(e):
            return (
                e.booked_at.replace(tzinfo=timezone.utc)
                .astimezone(ZoneInfo(unit.zone))
                .date()
            )

        for day, group in group_by(
            (e for e in DATED_ENTRIES if e.calendar_id == unit.id), get_local_date
        ).items():
            if day in unit.span:
                shifted_count = sum(e.day != day for e in group)
                yield unit.id, day, day in unit.open_days, *count_and_sum(
                    group
                ), shifted_count


@definition
def period_to_date_totals():
    for unit in UNITS.values():
        for day in {e.day for e in unit.entries}:
            period_starts = *get_period_starts(day), month_start(
                day, 1 - get_fiscal_period(day, unit.fiscal_month)[2]
            )
            yield unit.id, day, *(
                sum_cents(between(unit.entries, start, day)) for start in period_starts
            )


@definition
def iso_week_year_over_year():
    by_week = group_by(
        DATED_ENTRIES, lambda e: (e.calendar_id, *e.day.isocalendar()[:2])
    )
    for (unit_id, year, week), group in by_week.items():
        prior_total = sum_cents_or_none(by_week, (unit_id, year - 1, week))
        change = None if prior_total is None else sum_cents(group) - prior_total
        yield unit_id, year * 100 + week, f"S{week:02}-{year}", *count_and_sum(
            group
        ), prior_total, change


@definition
def retail_period_totals():
    period_by_week = [None] + [
        n for n, weeks in enumerate([4, 4, 5] * 4, 1) for _ in range(weeks)
    ]

    def get_group_key(e):
        return (
            e.calendar_id,
            e.day.isocalendar().year,
            period_by_week[e.day.isocalendar().week],
        )

    for (unit_id, year, period), group in (
        by_period := group_by(DATED_ENTRIES, get_group_key)
    ).items():
        prior_total = sum_cents_or_none(by_period, (unit_id, year - 1, period))
        yield unit_id, year, period, *count_and_sum(group), sum_cents(
            group
        ), prior_total


@definition
def easter_aligned_totals():
    by_easter_offset = group_by(
        DATED_ENTRIES,
        lambda e: (e.calendar_id, e.day.year, (e.day - easter(e.day.year)).days),
    )
    for (unit_id, year, offset), group in by_easter_offset.items():
        if -48 <= offset <= 60:
            prior_total = sum_cents_or_none(
                by_easter_offset, (unit_id, year - 1, offset)
            )
            yield unit_id, year, offset, group[0].day, *count_and_sum(
                group
            ), prior_total


@definition
def holiday_effect():
    by_day = group_by(DATED_ENTRIES, lambda e: e.day)
    for day in days(min(by_day), max(by_day)):
        for offset in (n for n in (-1, 0, 1) if standard_holiday(day - n * ONE_DAY)):
            lookback_days = (day - weeks * 7 * ONE_DAY for weeks in (1, 2, 3, 4))
            baseline_days = [
                d for d in lookback_days if d >= min(by_day) and not standard_holiday(d)
            ]
            baseline = safe_divide(
                sum(len(by_day.get(d, [])) for d in baseline_days), len(baseline_days)
            )
            day_entries = by_day.get(day, [])
            holiday = day - offset * ONE_DAY
            lift = safe_divide(len(day_entries), baseline)
            yield holiday, offset, standard_holiday(holiday), *count_and_sum(
                day_entries
            ), baseline, lift


@definition
def business_day_pace():
    for unit in UNITS.values():

        def get_business_day_of_month(day):
            return sum(month_start(day) <= other <= day for other in unit.open_days)

        start, elapsed_days = month_start(unit.today), get_business_day_of_month(
            unit.today
        )
        total_days = get_business_day_of_month(dates_in_month(start)[-1])
        mtd_total = sum_cents(between(unit.entries, start, unit.today))
        prior_month_entries = between(
            unit.entries, month_start(start, -1), start - ONE_DAY
        )
        prior_mtd_total = sum_cents(
            e
            for e in prior_month_entries
            if get_business_day_of_month(e.day) <= elapsed_days
        )
        yield unit.id, unit.today, elapsed_days, total_days, mtd_total, prior_mtd_total, mtd_total * total_days / elapsed_days


@definition
def current_period_scorecard():
    for unit in UNITS.values():
        for grain, name in enumerate(("Data", "Semana", "Mês", "Trimestre", "Ano")):
            by_period = group_by(
                unit.entries, lambda e: get_period_starts(e.day)[grain]
            )
            start = get_period_starts(unit.today)[grain]
            period_total, prior_total = (
                sum_cents(by_period.get(d, []))
                for d in (start, get_period_starts(start - ONE_DAY)[grain])
            )
            to_date_total = sum_cents(between(unit.entries, start, unit.today))
            yield unit.id, f"{name} atual", start, period_total, to_date_total, prior_total


@definition
def month_over_prior_periods():
    by_month = group_by(
        ENTRIES_WITH_ACCOUNT, lambda e: (e.account_id, month_start(e.day))
    )
    for (account_id, start), group in by_month.items():
        prior_totals = [
            sum_cents_or_none(by_month, (account_id, month_start(start, offset)))
            for offset in (-1, -12)
        ]
        business_days, prior_year_business_days = (
            sum(map(is_open, dates_in_month(month_start(start, offset))))
            for offset in (0, -12)
        )
        label = f"{PORTUGUESE.months[start.month - 1][:3]}/{start:%y}"
        growth = safe_divide(
            sum_cents(group) / business_days * prior_year_business_days, prior_totals[1]
        )
        yield account_id, month_key(start), label, sum_cents(
            group
        ), *prior_totals, business_days, growth


@definition
def rolling_business_day_totals():
    for account_id, entries in ENTRIES_BY_ACCOUNT.items():
        by_day_index = group_by(entries, lambda e: bisect_left(BUSINESS_DAYS, e.day))
        for day_index, group in by_day_index.items():
            window_entries = [
                e for lag in range(20) for e in by_day_index.get(day_index - lag, [])
            ]
            yield account_id, BUSINESS_DAYS[day_index], sum_cents(
                group
            ), *count_and_sum(window_entries)


@definition
def month_end_balances():
    for account_id, entries in ENTRIES_BY_ACCOUNT.items():
        for start in {
            *map(
                month_start,
                days(min(e.day for e in entries), max(e.day for e in entries)),
            )
        }:
            balances = {
                day: sum_cents(between(entries, date.min, day))
                for day in dates_in_month(start)
            }
            avg_balance = fmean(balances[day] for day in balances if is_open(day))
            month_end = max(balances)
            yield account_id, month_key(start), sum_cents(
                between(entries, start, month_end)
            ), balances[month_end], avg_balance


@definition
def fiscal_month_matrix():
    for key, group in group_by(
        DATED_ENTRIES, lambda e: (e.account_id, get_fiscal_period(e.day)[0])
    ).items():
        by_month = group_by(group, lambda e: get_fiscal_period(e.day)[2])
        yield *key, *(
            sum_cents_or_none(by_month, month) for month in range(1, 13)
        ), sum_cents(group)


@definition
def fiscal_cohort_retention():
    cohorts = group_by(
        ENTRIES_BY_ACCOUNT.values(),
        lambda entries: get_fiscal_period(min(e.day for e in entries))[:2],
    )
    for cohort, accounts in cohorts.items():
        quarters = [
            q
            for entries in accounts
            for q in {e.day.year * 4 + (e.day.month + 2) // 3 for e in entries}
        ]
        for quarter in set(quarters):
            active_count = quarters.count(quarter)
            yield *cohort, quarter - min(quarters), active_count, len(
                accounts
            ), active_count / len(accounts)


@definition
def fiscal_hierarchy_totals():
    for unit in UNITS.values():
        for depth, grain in enumerate(("unit", "year", "quarter", "month")):
            groups = group_by(
                unit.entries,
                lambda e: get_fiscal_period(e.day, unit.fiscal_month)[:depth],
            )
            for key, group in groups.items():
                account_ids = {e.account_id for e in group} - {None}
                yield unit.id, grain, *key, *[None] * (3 - depth), *count_and_sum(
                    group
                ), len(account_ids)


@definition
def top_accounts_per_fiscal_quarter():
    for unit in UNITS.values():
        entries_with_account = (e for e in unit.entries if e.account_id)
        for quarter, group in group_by(
            entries_with_account,
            lambda e: get_fiscal_period(e.day, unit.fiscal_month)[:2],
        ).items():
            totals = {
                key: sum_cents(entries)
                for key, entries in group_by(group, lambda e: e.account_id).items()
            }
            for rank, key in enumerate(
                sorted(totals, key=lambda key: (-totals[key], key))[:3], 1
            ):
                yield unit.id, *quarter, rank, key, totals[key], safe_divide(
                    totals[key], sum_cents(group)
                )


@definition
def target_vs_actual():
    for unit in UNITS.values():
        targets = {
            month: amount for unit_id, month, amount in TARGETS if unit_id == unit.id
        }
        entries_by_month = group_by(unit.entries, lambda e: month_key(e.day))
        for month in targets.keys() | entries_by_month.keys():
            start, actual = date(*divmod(month, 100), 1), sum_cents(
                entries_by_month.get(month, [])
            )
            ytd_months = [
                month_key(month_start(start, -n))
                for n in range(get_fiscal_period(start, unit.fiscal_month)[2])
            ]
            target_actual_pairs = (
                (targets.get(m, 0), sum_cents(entries_by_month.get(m, [])))
                for m in ytd_months
            )
            target = targets.get(month)
            yield unit.id, month, target, actual, safe_divide(actual, target), *map(
                sum, zip(*target_actual_pairs)
            )


@definition
def consolidate_fiscal_years():
    for unit, member_ids in ((UNITS[1], (1, 2, 3)), (UNITS[2], (2,))):
        entries = (
            e
            for e in DATED_ENTRIES
            if e.calendar_id in member_ids and e.day >= unit.first_day
        )
        by_quarter = group_by(
            entries, lambda e: get_fiscal_period(e.day, unit.fiscal_month)[:2]
        )
        for quarter, group in by_quarter.items():
            yield unit.id, *quarter, len(
                {e.calendar_id for e in group}
            ), *count_and_sum(group)


def sort_rows(rows):
    def get_sort_key(row):
        exact_values = (
            value
            for value in row
            if value is None or isinstance(value, (int, str, date))
        )
        return [(value is not None, value) for value in exact_values]

    return sorted(map(tuple, rows), key=get_sort_key)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_inputs(tmp_path_factory.mktemp("company"), **TABLES)

    def run_query(name):
        return discover_queries()[name](spark, input_dir).collect()

    query_names = [
        *DEFINITIONS,
        "sort_by_label",
        "validate_published_calendars",
        "validate_date_table",
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_results(results, name):
    actual = sort_rows(results[name].result())
    expected = sort_rows(DEFINITIONS[name]())
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        )


def test_labels_sort_chronologically(results):
    labels = group_by(results["sort_by_label"].result(), lambda row: row.label_column)
    assert len(labels) == 14
    assert all(
        sum(row.entry_count for row in group) == len(DATED_ENTRIES)
        for group in labels.values()
    )
    assert tuple(row.label for row in labels["DiaSemanaNome"]) == PORTUGUESE.weekdays
    assert [row.label for row in labels["MesAtual"]][-3:] == [
        "Set/24",
        "Mês atual",
        "Dez/24",
    ]
    assert labels["MesFiscalNome"][0][1:3] == ("Abril", 1)


def test_format_columns_handles_orders_from_any_year(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, orders=[{"o_orderkey": 1, "o_orderdate": datetime(2002, 1, 1)}]
    )
    order = discover_queries()["format_columns"](spark, input_dir).first()
    assert (order.Data, order.E_Feriado, order.AnoFiscal) == (
        "1/1/2002",
        "1",
        "2001-2002",
    )


def test_only_legacy_week_labels_fail_validation(results):
    # S52-2023 and S01-2024 are ambiguous: each labels a week at both the start and end of its year.
    week_columns = ("SemanaAnoIsoNome", "SemanaAtual")
    unit_failures, aggregated_failures = (
        sort_rows(row for row in results[name].result() if row.violations)
        for name in ("validate_published_calendars", "validate_date_table")
    )
    assert unit_failures == [
        ("as_written", unit_id, check, 2) for unit_id in UNITS for check in week_columns
    ]
    assert aggregated_failures == [
        ("as_written", check, 4, 2) for check in week_columns
    ]
