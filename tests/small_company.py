"""A small synthetic company dataset with reference calendars computed per day in plain Python."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from types import SimpleNamespace as Record

from dateutil.easter import easter

from folhinha.spec import STANDARD_FIXED_HOLIDAYS, STANDARD_MOVABLE_HOLIDAYS

ONE_DAY = timedelta(1)
_rng = random.Random(4)


def days(first_day, last_day):
    return [first_day + n * ONE_DAY for n in range((last_day - first_day).days + 1)]


def month_key(day):
    return day.year * 100 + day.month


def month_start(day, later=0):
    year, month = divmod(day.year * 12 + day.month - 1 + later, 12)
    return date(year, month + 1, 1)


def dates_in_month(day):
    return days(month_start(day), month_start(day, 1) - ONE_DAY)


def get_fiscal_period(day, start_month=4):
    """Return the fiscal year label, fiscal quarter label and fiscal month number for ``day``."""
    shifted = month_start(day, 1 - start_month)
    year_label = (
        str(day.year) if start_month == 1 else f"{shifted.year}-{shifted.year + 1}"
    )
    return year_label, f"T{(shifted.month + 2) // 3}", shifted.month


@cache
def standard_holiday(day, legacy=False):
    easter_sunday = easter(day.year) + 7 * ONE_DAY * (
        legacy and day.year in (2022, 2026, 2029)
    )
    names = [
        name
        for name, *month_day in STANDARD_FIXED_HOLIDAYS
        if month_day == [day.month, day.day]
    ]
    names += [
        name
        for name, offset in STANDARD_MOVABLE_HOLIDAYS
        if easter_sunday + offset * ONE_DAY == day
    ]
    return " / ".join(names) or None


def is_open(day, legacy=False):
    return day.weekday() not in ((4, 5) if legacy else (5, 6)) and not standard_holiday(
        day, legacy
    )


def group_by(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return dict(groups)


def sum_cents(entries):
    return sum(entry.amount_cents or 0 for entry in entries)


def count_and_sum(entries):
    return len(entries), sum_cents(entries)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def _random_timestamp():
    day = date(
        _rng.choice([2022, 2023, 2024, 2024]), _rng.choice([1, 3, 4, 4, 9, 10, 12]), 1
    )
    return datetime.fromordinal(day.toordinal()) + timedelta(
        minutes=_rng.randrange(31 * 1440)
    )


def _make_entry(entry_id):
    booked_at = _random_timestamp()
    return Record(
        entry_id=entry_id,
        calendar_id=_rng.choice([1, 1, 2, 2, 3, 9]),
        account_id=_rng.choice([None, 1, 1, 2, 3, 4, 10 + entry_id % 40]),
        booked_at=booked_at,
        day=booked_at.date(),
        received_at=booked_at + timedelta(minutes=_rng.choice([-5, 45, 2000, 30_000])),
        channel=_rng.choice(["web", None]),
        quantity=_rng.choice([1, 2, None]),
        amount_cents=_rng.choice([None, -300, 100, 250, 999]),
        term_days=_rng.choice([None, -3, 0, 1, 30, 120]),
    )


def _make_range(range_id):
    start = _random_timestamp().date()
    duration_days = _rng.choice([None, -2, 0, 3, 4, 20, 70])
    return Record(
        range_id=range_id,
        calendar_id=_rng.choice([1, 2, 9]),
        account_id=_rng.choice([None, 1, 2, 3]),
        start_date=start,
        end_date=None if duration_days is None else start + duration_days * ONE_DAY,
        amount_cents=_rng.choice([None, -1000, 777]),
    )


DATED_ENTRIES = [_make_entry(entry_id) for entry_id in range(900)]
DATED_ENTRIES += DATED_ENTRIES[:30]
UNDATED_ENTRY = Record(
    **vars(_make_entry(-1)) | {"calendar_id": 1, "booked_at": None, "day": None}
)
ENTRIES = [*DATED_ENTRIES, UNDATED_ENTRY]
RANGES = [_make_range(range_id) for range_id in range(150)]
BUSINESS_DAYS = [
    day for day in days(date(2020, 1, 1), date(2029, 12, 31)) if is_open(day)
]


def _make_unit(calendar_id, first_day, today, fiscal_month, zone, holidays):
    span = days(first_day, date(2024, 12, 31))
    entries = [
        e
        for e in DATED_ENTRIES
        if e.calendar_id == calendar_id and span[0] <= e.day <= span[-1]
    ]
    open_days = [day for day in span if day.weekday() < 5 and day not in holidays]
    return Record(id=calendar_id, **locals())


_CARNIVAL_DATES = {easter(year) - 47 * ONE_DAY for year in (2022, 2023, 2024)}
_FAIR_DATES = {date(year, 10, 3) for year in (2022, 2023, 2024)}
UNITS = {
    1: _make_unit(
        1,
        date(2022, 3, 10),
        date(2024, 10, 15),
        4,
        "America/Sao_Paulo",
        _CARNIVAL_DATES | _FAIR_DATES,
    ),
    2: _make_unit(2, date(2023, 1, 1), date(2024, 4, 6), 1, "Asia/Tokyo", set()),
}

# (calendar_id, month_key, amount_cents), in ascending set_at order.
TARGETS = [
    (1, 202404, 5),
    (1, 202404, 1000),
    (1, 202406, -77),
    (2, 202401, 0),
    (9, 202401, 1),
]
FILTERS = [
    (1, "MesAtual", "Mês atual"),
    (1, "Feriado", "Feira"),
    (2, "DiaSemanaNome", "Domingo"),
    (1, "MesAtual", "Out/24"),
    (1, "Ano", "2024"),
    (3, "Feriado", "Feira"),
]


def _make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def _to_datetime(day):
    return datetime.fromordinal(day.toordinal())


# Unit hierarchy, parent to child: 1 -> 3 -> 2. Unit 3's spec fails validation; unit 9 has no spec.
TABLES = {
    "calendar_specs": _make_records(
        "calendar_id parent_id start_date as_of future_years fiscal_start_month time_zone",
        *(
            (
                u.id,
                {2: 3}.get(u.id),
                str(u.first_day),
                _to_datetime(u.today),
                0,
                u.fiscal_month,
                u.zone,
            )
            for u in UNITS.values()
        ),
        (3, 1, "soon"),
    ),
    "fixed_rules": _make_records(
        "rule_id calendar_id holiday_name month_num day_num rule_order",
        (1, 1, "Feira", 10, 3, 1),
    ),
    "movable_rules": _make_records(
        "rule_id calendar_id holiday_name offset_days rule_order",
        (1, 1, "Entrudo", -47, 1),
    ),
    "rule_edits": _make_records(
        "edit_id rule_id edit_kind calendar_id holiday_name month_num day_num rule_order edited_at",
        (1, 1, "put", 1, "Feira", 10, 5, 1, datetime(2024, 1, 1)),
    ),
    "refresh_runs": _make_records(
        "run_id calendar_id run_at",
        (1, 2, datetime(2024, 3, 28)),
        (2, 2, datetime(2024, 4, 3)),
    ),
    "ledger_entries": [vars(entry) for entry in ENTRIES],
    "date_ranges": [vars(period) for period in RANGES],
    "month_targets": _make_records(
        "target_id set_at calendar_id month_key amount_cents",
        *((n, datetime(2024, 1, 1 + n), *target) for n, target in enumerate(TARGETS)),
    ),
    "saved_filters": _make_records(
        "filter_id calendar_id filter_column filter_value",
        *((n, *f) for n, f in enumerate(FILTERS)),
    ),
    "imported_days": _make_records(
        "line_id calendar_id day_date cycle_label cycle_key",
        *((n, 1, date(2024, 1, 1), "A", 1) for n in range(3)),
        (3, 1, date(2024, 1, 5), "a", 2),
        (4, 1, None, "A", 2),
    ),
    "orders": _make_records(
        "o_orderkey o_orderdate o_totalprice o_orderpriority",
        (1, datetime(1998, 4, 9), 10.5, "HIGH"),
        (2, datetime(1998, 4, 10), 1.0, "HIGH"),
        (3, datetime(1998, 3, 31), 2.0, None),
    ),
    "lineitem": _make_records(
        "l_orderkey l_shipdate",
        (1, datetime(1998, 4, 13)),
        (2, datetime(1998, 4, 22)),
        (3, datetime(1998, 3, 30)),
    ),
}
