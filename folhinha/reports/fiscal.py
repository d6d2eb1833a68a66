"""Reports by unit-specific fiscal year and quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    collect_set,
    count_if,
    day,
    desc,
    element_at,
    get,
    greatest,
    grouping_id,
    lag,
    last_day,
    lead,
    least,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from folhinha.functions.attributes import DayAttributes
from folhinha.functions.numbers import flag
from folhinha.functions.periods import (
    fiscal_month,
    fiscal_quarter_start,
    fiscal_year,
    month_index,
    month_key,
)
from folhinha.operators.hierarchy import UnitHierarchy
from folhinha.operators.specs import accepted_units
from folhinha.operators.totals import (
    rollup_aggregates,
    daily_totals,
    entry_aggregates,
    total,
    with_booking_day,
    filter_to_unit_span,
)
from folhinha.scheduling.targets import current_targets

_GRAINS = ("unit", "year", "quarter", "month")


def fiscal_hierarchy_totals(entries: DataFrame, units: DataFrame) -> DataFrame:
    """Return totals and exact distinct account counts by unit and fiscal year, quarter and month.

    Each account-month is tagged with the coarsest grain at which it is the account's first
    occurrence. This makes the counts additive, so accounts are shuffled once for all four grains.
    """
    account_months = (
        filter_to_unit_span(with_booking_day(entries), units)
        .withColumn("start", trunc("Data", "month"))
        .groupBy("calendar_id", "fiscal_month", "account_id", "start")
        .agg(*entry_aggregates())
    )
    account_window = Window.partitionBy("calendar_id", "account_id").orderBy("start")
    month_gap = month_index("start") - month_index(lag("start").over(account_window))
    fiscal_month_offset = fiscal_month("start", col("fiscal_month")) - 1
    first_seen_level = (
        when(col("gap").isNull(), _GRAINS.index("unit"))
        .when(col("gap") > fiscal_month_offset, _GRAINS.index("year"))
        .when(col("gap") > fiscal_month_offset % 3, _GRAINS.index("quarter"))
        .otherwise(_GRAINS.index("month"))
    )
    first_seen_counts = (
        count_if(col("account_id").isNotNull() & (first_seen_level <= level)).alias(
            grain
        )
        for level, grain in enumerate(_GRAINS)
    )
    group_cols = ["calendar_id", "AnoFiscal", "TrimestreFiscal", "MesFiscalNum"]
    monthly_totals = (
        account_months.withColumn("gap", month_gap)
        .groupBy("calendar_id", "fiscal_month", "start")
        .agg(*rollup_aggregates(), *first_seen_counts)
        .select("*", *_fiscal_columns("start", *group_cols[1:]))
    )
    level = len(_GRAINS) - bit_count(grouping_id())
    return (
        monthly_totals.groupingSets(
            [group_cols[: depth + 1] for depth in range(len(group_cols))], *group_cols
        )
        .agg(
            element_at(lit(list(_GRAINS)), level).alias("grain"),
            *rollup_aggregates(),
            element_at(array(*map(F.sum, _GRAINS)), level).alias("account_count"),
        )
        .select(
            "calendar_id",
            "grain",
            *group_cols[1:],
            "entry_count",
            "total_cents",
            "account_count",
        )
    )


def top_accounts_per_fiscal_quarter(
    entries: DataFrame, units: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each unit's top N accounts per fiscal quarter and their share of all account totals.

    The quarter total uses a separate aggregation rather than a second window, so each task
    shuffles only its local top N and no task processes all of a unit's accounts.
    """
    quarter_keys = ["calendar_id", "fiscal_month", "quarter_start"]
    account_totals = (
        filter_to_unit_span(
            with_booking_day(entries.filter(col("account_id").isNotNull())), units
        )
        .withColumn("quarter_start", fiscal_quarter_start("Data", col("fiscal_month")))
        .groupBy(*quarter_keys, "account_id")
        .agg(total("amount_cents").alias("total_cents"))
    )
    rank_window = Window.partitionBy(*quarter_keys).orderBy(
        desc("total_cents"), "account_id"
    )
    return (
        account_totals.withColumn("account_rank", row_number().over(rank_window))
        .filter(col("account_rank") <= top_n)
        .join(
            account_totals.groupBy(*quarter_keys).agg(
                F.sum("total_cents").alias("quarter_cents")
            ),
            quarter_keys,
        )
        .select(
            "calendar_id",
            *_fiscal_columns("quarter_start", "AnoFiscal", "TrimestreFiscal"),
            "account_rank",
            "account_id",
            "total_cents",
            try_divide("total_cents", "quarter_cents").alias("quarter_share"),
        )
    )


def target_vs_actual(
    targets: DataFrame, entries: DataFrame, units: DataFrame
) -> DataFrame:
    """Compare each unit's targets with its actuals, by month and fiscal year to date.

    A month is included if it has a target or entries. ``attainment`` is actual / target.
    """
    month_keys = ["calendar_id", "fiscal_month", "month_start"]
    month_end_targets = current_targets(targets).withColumn(
        "Data", last_day("month_start")
    )
    monthly_targets = filter_to_unit_span(
        month_end_targets, units, one_row_per_day=True
    ).select(*month_keys, col("amount_cents").alias("target_cents"))
    actuals = (
        filter_to_unit_span(
            daily_totals(entries, "calendar_id"), units, one_row_per_day=True
        )
        .withColumn("month_start", trunc("Data", "month"))
        .select(*month_keys, "total_cents")
    )
    year = fiscal_year("month_start", col("fiscal_month"))
    ytd_window = Window.partitionBy("calendar_id", year).orderBy("month_start")
    return (
        actuals.unionByName(monthly_targets, allowMissingColumns=True)
        .groupBy(*month_keys)
        .agg(
            F.max("target_cents").alias("target_cents"),
            total("total_cents").alias("actual_cents"),
        )
        .select(
            "calendar_id",
            month_key("month_start").alias("MesAnoNum"),
            "target_cents",
            "actual_cents",
            try_divide("actual_cents", "target_cents").alias("attainment"),
            F.sum(zeroifnull("target_cents"))
            .over(ytd_window)
            .alias("fiscal_target_cents"),
            F.sum("actual_cents").over(ytd_window).alias("fiscal_actual_cents"),
        )
    )


def consolidate_fiscal_years(entries: DataFrame, specs: DataFrame) -> DataFrame:
    """Roll up each unit and its descendants, using that unit's date range and fiscal quarters.

    Fiscal quarters vary by unit but always end on a month boundary, so totals are rolled up the
    hierarchy by month. ``unit_count`` is rolled up with them: a unit is counted in its last active
    period of a quarter, which can be identified from the months until its next active period.
    """
    units = accepted_units(specs)
    hierarchy = UnitHierarchy(specs)
    month = month_index("period_start")
    next_active_month = lead(month).over(
        Window.partitionBy("calendar_id").orderBy("period_start")
    )
    last_active_flags = {
        f"last_within_{months}": flag(
            coalesce(next_active_month - month >= months, lit(True))
        )
        for months in (1, 2, 3)
    }
    periods = _period_totals(entries, units, hierarchy).withColumns(last_active_flags)

    period_start = col("period_start")
    quarter_start = fiscal_quarter_start(period_start, col("fiscal_month"))
    closing_month = least(month_index(quarter_start) + 2, month_index("last_day"))
    last_active_count = get(array(*last_active_flags), closing_month - month)
    return (
        hierarchy.roll_up(periods, ["period_start"])
        .join(units, "calendar_id")
        .filter(period_start.between(col("first_day"), col("last_day")))
        .groupBy(
            "calendar_id",
            *_fiscal_columns("period_start", "AnoFiscal", "TrimestreFiscal"),
        )
        .agg(F.sum(last_active_count).alias("unit_count"), *rollup_aggregates())
    )


def _period_totals(
    entries: DataFrame, units: DataFrame, hierarchy: UnitHierarchy
) -> DataFrame:
    """Aggregate by unit and month, split at the unit's and its ancestors' calendar start dates."""
    mid_month_starts = units.filter(day("first_day") > 1).select(
        "calendar_id", "first_day"
    )
    split_dates = (
        hierarchy.inherit(mid_month_starts, by=["first_day"])
        .groupBy("calendar_id")
        .agg(collect_set("first_day").alias("cuts"))
    )
    latest_split = array_max(
        F.filter("cuts", lambda split_date: split_date <= col("Data"))
    )
    period_start = greatest(trunc("Data", "month"), latest_split)
    return (
        daily_totals(entries.filter(col("booked_at").isNotNull()), "calendar_id")
        .join(split_dates.hint("merge"), "calendar_id", "left")
        .groupBy("calendar_id", period_start.alias("period_start"))
        .agg(*rollup_aggregates())
    )


def _fiscal_columns(date_col: str, *names: str) -> list[Column]:
    return DayAttributes(col(date_col), fiscal_start_month=col("fiscal_month")).columns(
        *names
    )
