"""Per-account time series reports.

Each report first aggregates to one row per account and period, so even an account with a third of
all entries has at most a few thousand rows in its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from folhinha.functions.numbers import quotient
from folhinha.functions.periods import fiscal_quarter_start, month_index, month_key
from folhinha.operators.calendar import Calendar
from folhinha.operators.totals import entry_aggregates, total, with_booking_day
from folhinha.operators.windows import value_before


def month_over_prior_periods(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare each account's monthly totals month over month and year over year.

    ``daily_ratio`` compares the two years per business day, which adjusts for movable holidays.
    """
    months = (
        calendar.days("MesAnoNum", "MesAnoNome", "E_DiaUtil")
        .groupBy(month_index("Data").alias("month"), "MesAnoNum", "MesAnoNome")
        .agg(F.sum("E_DiaUtil").cast("int").alias("business_days"))
    )
    monthly_totals = (
        calendar.covered(_drop_null_accounts(entries), "booked_at")
        .groupBy("account_id", month_index("Data").alias("month"))
        .agg(total("amount_cents").alias("total_cents"))
        .join(broadcast(months), "month")
        .withColumn("daily_cents", try_divide("total_cents", "business_days"))
    )
    partition_keys = ["account_id"]
    prior_daily_cents = value_before("daily_cents", partition_keys, "month", 12)
    return monthly_totals.select(
        "account_id",
        "MesAnoNum",
        "MesAnoNome",
        "total_cents",
        value_before("total_cents", partition_keys, "month", 1).alias(
            "prior_month_cents"
        ),
        value_before("total_cents", partition_keys, "month", 12).alias(
            "prior_year_cents"
        ),
        "business_days",
        try_divide("daily_cents", prior_daily_cents).alias("daily_ratio"),
    )


def rolling_business_day_totals(
    entries: DataFrame, calendar: Calendar, business_days: int = 20
) -> DataFrame:
    """Compute each account's rolling totals over a trailing window of business days.

    Entries on non-business days roll forward to the next business day. There is one row per
    business day with entries. Its window covers that day and the preceding business days, whether
    or not the account was active on them.
    """
    business_day_lookup = (
        calendar.numbered_days()
        .filter(col("following_day").isNotNull())
        .withColumn("number", col("business_number") + 1 - col("E_DiaUtil"))
    )
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy("number")
        .rangeBetween(1 - business_days, 0)
    )
    return (
        with_booking_day(_drop_null_accounts(entries))
        .join(broadcast(business_day_lookup), "Data")
        .groupBy("account_id", "number", "following_day")
        .agg(*entry_aggregates())
        .select(
            "account_id",
            col("following_day").alias("Data"),
            col("total_cents").alias("day_cents"),
            F.sum("entry_count").over(rolling_window).alias("rolling_count"),
            F.sum("total_cents").over(rolling_window).alias("rolling_cents"),
        )
    )


def month_end_balances(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each account's monthly closing balance and mean business-day balance.

    Covers every month from the account's first entry to its last. An entry affects the balance on
    the remaining business days of its month, so weighting it by that count gives the mean without
    a row per account and day.
    """
    month_window = Window.partitionBy("month_start")
    weights = (
        calendar.days("E_DiaUtil")
        .withColumn("month_start", trunc("Data", "month"))
        .select(
            "*",
            F.sum("E_DiaUtil")
            .over(month_window.orderBy(desc("Data")))
            .alias("days_left"),
            F.sum("E_DiaUtil").over(month_window).alias("business_days"),
        )
    )
    active_months = (
        with_booking_day(_drop_null_accounts(entries))
        .join(broadcast(weights), "Data")
        .groupBy("account_id", "month_start", "business_days")
        .agg(
            total("amount_cents").alias("movement"),
            total(col("amount_cents").cast("double") * col("days_left")).alias(
                "cent_days"
            ),
        )
    )

    account_window = Window.partitionBy("account_id").orderBy("month_start")
    month = month_index("month_start")
    gap_months = coalesce(lead(month).over(account_window) - month - 1, lit(0))
    all_months = active_months.withColumns(
        {
            "closing_cents": F.sum("movement").over(account_window),
            "quiet_months": gap_months,
        }
    ).withColumn("months_on", explode(sequence(lit(0), "quiet_months")))

    is_active = col("months_on") == 0
    closing_balance = col("closing_cents")
    days_col = "business_days"
    opening_balance = (closing_balance - col("movement")).cast("double")
    mean_balance = try_divide(
        opening_balance * col(days_col) + col("cent_days"), days_col
    )
    return all_months.select(
        "account_id",
        month_key(add_months("month_start", "months_on")).alias("MesAnoNum"),
        when(is_active, col("movement")).otherwise(0).alias("movement_cents"),
        "closing_cents",
        when(is_active, mean_balance)
        .otherwise(closing_balance)
        .alias("mean_balance_cents"),
    )


def fiscal_month_matrix(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Pivot totals to one row per account and fiscal year, with month columns in fiscal order.

    Months without entries are null, and entries with a null account are grouped in their own row.
    """
    month_names = calendar.spec.names.months
    start_index = calendar.spec.fiscal_start_month - 1
    amount = coalesce("amount_cents", lit(0))
    month_aggregates = (
        F.sum(when(col("MesFiscalNum") == month_num, amount)).alias(
            f"{name[:3].lower()}_cents"
        )
        for month_num, name in enumerate(
            month_names[start_index:] + month_names[:start_index], 1
        )
    )
    return (
        calendar.dated(entries, "booked_at", "AnoFiscal", "MesFiscalNum")
        .groupBy("account_id", "AnoFiscal")
        .agg(*month_aggregates, F.sum(amount).alias("total_cents"))
    )


def fiscal_cohort_retention(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute quarterly retention for accounts grouped by the fiscal quarter of their first entry.

    ``quarters_since`` is 0 in the cohort's first quarter. An account can skip quarters and return.
    """
    quarter = fiscal_quarter_start("Data", calendar.spec.fiscal_start_month)
    cohort_activity = (
        calendar.covered(_drop_null_accounts(entries), "booked_at")
        .select("account_id", quarter.alias("quarter"))
        .distinct()
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("account_id")))
        .groupBy("cohort", "quarter")
        .agg(count("*").alias("active_accounts"))
    )
    # Every account in a cohort is active in its first quarter, so the maximum is the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort"))
    quarters_since = quotient(month_index("quarter") - month_index("cohort"), 3)
    return cohort_activity.select(
        *calendar.attributes(col("cohort")).columns("AnoFiscal", "TrimestreFiscal"),
        quarters_since.cast("int").alias("quarters_since"),
        "active_accounts",
        cohort_size.alias("cohort_accounts"),
        (col("active_accounts") / cohort_size).alias("retention"),
    )


def _drop_null_accounts(entries: DataFrame) -> DataFrame:
    return entries.filter(col("account_id").isNotNull())
