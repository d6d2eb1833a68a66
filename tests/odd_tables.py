"""Generate small edge-case input tables. All values, including malformed text, are synthetic."""

import random
from datetime import date, datetime, timedelta

from folhinha.model import TEXT_COLUMNS
from tests.support import write_inputs

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

EDGE_CASE_NAMES = [
    "Festa",
    "festa",
    " Festa ",
    "São João",
    "São João",
    'Dia "livre", talvez',
    "barra\\",
    '\\"',
    '"',
    '""',
    "linha\nnova",
    "linha\r\nnova",
    "\rretorno\r",
    "\t",
    "#1",
    "null",
    "Um / Dois",
    "\U0001f389",
]

_UNIT_IDS = range(1, 41)
_TIME_ZONES = [
    "America/Sao_Paulo",
    "Pacific/Auckland",
    "Asia/Kolkata",
    "EST",
    "PST",
    "+03:00",
    "utc",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1500, 6, 1),
    datetime(1899, 12, 31, 12),
    datetime(1970, 1, 1),
    datetime(2000, 4, 21, 8),
    datetime(2011, 12, 30, 12),
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2021, 1, 1, 0, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 12, 30, 9),
    datetime(2025, 1, 2, 18),
    datetime(2029, 12, 29, 10),
    datetime(2029, 12, 31, 23, 59, 59),
    datetime(2030, 1, 1),
    datetime(4100, 1, 1),
]

# Each entry overrides some parameters of one otherwise valid spec.
_EDGE_CASE_SPECS = [
    {"start_date": None, "future_years": None, "fiscal_start_month": None},
    {"start_date": "1923-07-15", "future_years": 0},
    {"start_date": "2020-12-01", "as_of": datetime(2021, 1, 1)},
    {
        "start_date": "2025-01-02",
        "as_of": datetime(2024, 12, 31, 23, 59),
        "future_years": 1,
    },
    {"start_date": "2024-11-20"},
    {"start_date": "2023-12-30", "as_of": datetime(2023, 12, 31), "future_years": 0},
    {"start_date": "2024-09-10", "as_of": datetime(2024, 10, 15)},
    {"as_of": datetime(2024, 9, 1)},
    {"start_date": "2020-01-01\n"},
    {"start_date": "2021-02-29"},
    {"start_date": "٢٠٢٠-01-01"},
    {"start_date": "1899-12-31"},
    {"start_date": "2041-01-01"},
    {"as_of": None},
    {"as_of": datetime(2200, 1, 1)},
    {"future_years": INT_MAX},
    {"future_years": -1},
    {"fiscal_start_month": INT_MIN},
]


def write_edge_case_tables(folder, seed=7):
    """Write all input tables to ``folder``."""
    generator = _EdgeCaseGenerator(seed)
    write_inputs(
        folder,
        calendar_specs=map(generator.spec, _UNIT_IDS),
        fixed_rules=map(generator.fixed_rule, range(250)),
        movable_rules=map(generator.movable_rule, range(120)),
        rule_edits=generator.with_copies(map(generator.edit, range(200))),
        refresh_runs=generator.with_copies(map(generator.run, range(80))),
        ledger_entries=generator.with_copies(map(generator.entry, range(3000))),
        date_ranges=map(generator.service_period, range(300)),
        month_targets=map(generator.target, range(300)),
        saved_filters=map(generator.saved_filter, range(600)),
        imported_days=map(generator.imported_day, range(300)),
        locale_names=map(generator.locale_name, range(80)),
        orders=map(generator.order, range(200)),
        lineitem=generator.with_copies(map(generator.line, range(400))),
        events=generator.with_copies(
            {"event_id": n, "ts": generator.moment()} for n in range(100)
        ),
    )


class _EdgeCaseGenerator:
    """Generate edge-case rows, skewed so that one unit and one account each get about a third."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def number(self, low, high):
        return self.random.randint(low, high)

    def mostly(self, typical, *edge_cases):
        return typical if self.random.random() < 0.8 else self.pick(*edge_cases)

    def with_copies(self, records):
        records = list(records)
        records += self.random.choices(records, k=len(records) // 5) + records[:1] * 20
        self.random.shuffle(records)
        return records

    def unit(self):
        return self.pick(1, self.number(1, 8), self.number(1, 42))

    def account(self):
        return self.mostly(self.pick(1, self.number(2, 30)), None)

    def moment(self):
        days_back = self.pick(self.number(0, 140), self.number(0, 1850))
        typical_ts = datetime(2025, 1, 10) - timedelta(
            days_back, microseconds=self.number(0, 10**11)
        )
        return self.mostly(typical_ts, *_EDGE_CASE_TIMESTAMPS)

    def amount(self):
        return self.mostly(self.number(-500, 5000), None, 0, -1, 2**40)

    def name(self):
        return self.mostly(self.pick(*EDGE_CASE_NAMES), None, "", "  ")

    def spec(self, unit_id):
        base_spec = {
            "calendar_id": unit_id,
            "parent_id": self.mostly(
                self.number(1, max(unit_id - 1, 3)), None, unit_id, 41
            ),
            "start_date": self.pick(
                "2020-01-01", "2023-01-01", "2024-02-29", "2024-09-17"
            ),
            "as_of": datetime(2024, 10, 15, self.number(0, 23)),
            "future_years": self.number(0, 1),
            "fiscal_start_month": unit_id % 12 + 1,
            "locale_code": self.pick("qaa", "qab", "QAA", None),
            "time_zone": (
                _TIME_ZONES[(unit_id - 1) % len(_TIME_ZONES)] if unit_id % 10 else None
            ),
        }
        return base_spec | (
            _EDGE_CASE_SPECS[unit_id - 1] if unit_id <= len(_EDGE_CASE_SPECS) else {}
        )

    def rule(self, rule_id):
        return {
            "rule_id": rule_id,
            "calendar_id": self.unit(),
            "holiday_name": self.name(),
            "rule_order": self.number(1, 4),
        }

    def fixed_rule(self, rule_id):
        typical_month_day = self.pick(
            (4, 21), (2, 29), (12, 31), (self.number(1, 12), self.number(1, 31))
        )
        month, day = self.mostly(
            typical_month_day, (2, 30), (None, 1), (0, 1), (INT_MAX, 1), (1, INT_MIN)
        )
        return self.rule(rule_id) | {"month_num": month, "day_num": day}

    def movable_rule(self, rule_id):
        typical_offset = self.pick(-365, -100, -48, -2, 0, 60, 284, 365)
        return self.rule(rule_id) | {
            "offset_days": self.mostly(typical_offset, None, 366, INT_MIN)
        }

    def edit(self, edit_id):
        return self.fixed_rule(self.number(180, 290)) | {
            "edit_id": edit_id,
            "edit_kind": self.mostly(self.pick("put", "put", "drop"), None, "PUT"),
            "edited_at": datetime(2024, 5, self.number(1, 3)),
        }

    def run(self, run_id):
        unit_id = self.mostly(self.unit(), None)
        return {"run_id": run_id, "calendar_id": unit_id, "run_at": self.moment()}

    def entry(self, entry_id):
        booked_at = self.moment()
        delay = timedelta(
            hours=self.pick(-1, 0, 1, 24, 70, 900), microseconds=self.number(0, 1)
        )
        date_strings = (
            "2024-02-29",
            " 05/06/2021 ",
            "20240307",
            "45292",
            "00001",
            "2023-02-29",
            "99999",
        )
        invalid_dates = (
            None,
            "",
            " ",
            "2024-3-7",
            "31/04/2023",
            "2024-01-01\n",
            "\t20240101",
            "22000101",
        )
        return {
            "entry_id": entry_id,
            "calendar_id": self.unit(),
            "account_id": self.account(),
            "booked_at": booked_at,
            "received_at": (booked_at or datetime(2024, 10, 1)) + delay,
            "doc_date": self.pick(*date_strings, *invalid_dates),
            "channel": self.pick("web", "WEB", "batch", "", None),
            "quantity": self.mostly(self.number(-3, 9), None, INT_MAX),
            "amount_cents": self.amount(),
            "term_days": self.mostly(
                self.pick(0, self.number(-40, 90)), None, INT_MAX, INT_MIN
            ),
        }

    def service_period(self, range_id):
        typical_start = date(2019, 11, 1) + timedelta(self.number(0, 2000))
        start = self.mostly(typical_start, date(2029, 12, 20), date(2011, 12, 1))
        end = start + timedelta(self.mostly(self.number(0, 12), -3, 0, 70, 400, 2500))
        return {
            "range_id": range_id,
            "calendar_id": self.unit(),
            "account_id": self.account(),
            "start_date": self.mostly(start, start, None),
            "end_date": self.mostly(end, end, None),
            "amount_cents": self.mostly(self.amount(), 2**63 - 1, -(2**63)),
        }

    def target(self, target_id):
        typical_month_key = self.pick(2023, 2024) * 100 + self.number(1, 12)
        return {
            "target_id": target_id,
            "calendar_id": self.unit(),
            "month_key": self.mostly(
                typical_month_key, None, 202400, 202313, 2024, INT_MAX, INT_MIN
            ),
            "amount_cents": self.amount(),
            "set_at": datetime(2023, 1, self.number(1, 2)),
        }

    def saved_filter(self, filter_id):
        matching_filters = [
            ("MesAtual", "Mês atual"),
            ("MesAtual", "Out/24"),
            ("MesAnoNome", "Out/23"),
            ("SemanaAtual", "Semana atual"),
            ("DataAtual", "Data atual"),
            ("DataAtual", "2024-10-14"),
            ("DiaSemanaNomeAbrev", "Sáb"),
            ("AnoFiscal", "2024"),
            ("Feriado", self.pick(*EDGE_CASE_NAMES)),
        ]
        column, value = self.pick(*matching_filters)
        return {
            "filter_id": filter_id,
            "calendar_id": self.unit(),
            "filter_column": self.mostly(
                column, None, "Ano", "mesatual", self.pick(*TEXT_COLUMNS)
            ),
            "filter_value": self.mostly(value, None, "mês atual", "T1"),
        }

    def imported_day(self, line_id):
        typical_date = date(2024, 1, 1) + timedelta(self.number(0, 90))
        return {
            "line_id": line_id,
            "calendar_id": self.unit(),
            "day_date": self.mostly(typical_date, None, None, date(2019, 12, 31)),
            "cycle_label": self.pick("C1", "c1", "C2", None),
            "cycle_key": self.mostly(1, 2, None),
        }

    def locale_name(self, name_id):
        return {
            "name_id": name_id,
            "locale_code": self.pick("qaa", "qab"),
            "name_kind": self.mostly(self.pick("month", "weekday"), "Month", None),
            "name_num": self.mostly(self.number(1, 12), 0, 13, None),
            "name_text": self.mostly(
                self.pick(*EDGE_CASE_NAMES), None, "", "\U00010400a\U00010401bc"
            ),
        }

    def history_moment(self):
        typical_ts = datetime(1994, 12, 1) + timedelta(
            self.number(0, 2650), hours=self.number(0, 23)
        )
        return self.mostly(
            typical_ts, None, datetime(2000, 4, 21), datetime(1998, 6, 15, 23)
        )

    def order(self, order_id):
        return {
            "o_orderkey": order_id,
            "o_totalprice": self.mostly(self.number(1, 10**6) / 100, None),
            "o_orderdate": self.history_moment(),
            "o_orderpriority": self.pick("1-URGENT", "5-LOW", None),
        }

    def line(self, _):
        order_id = self.pick(1, self.number(0, 220))
        return {"l_orderkey": order_id, "l_shipdate": self.history_moment()}
