"""The trading calendar.

It has at most one row per date and does not grow with business volume, so it is always broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import named

SETTLEMENT_LAG_DAYS = 2


def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Parse the calendar, dropping invalid dates. A trading day must be both open and a settlement day."""
    iso_date_sql = r"regexp_replace(bass_dt, '(....)(..)(..)', '$1-$2-$3')"
    return (
        calendar.filter(r"bass_dt RLIKE r'\A(?!0000)[0-9]{8}\z'")
        .select(
            *named(
                calendar_date=f"try_cast({iso_date_sql} AS DATE)",
                is_settlement_day="sttl_day_yn <=> 'Y'",
                is_trading_day="is_settlement_day AND opnd_yn <=> 'Y'",
            )
        )
        .filter("calendar_date IS NOT NULL")
    )


def build_date_spine(calendar: DataFrame) -> DataFrame:
    """Return every date in the calendar's range, including missing dates, with its next trading day."""
    parsed = parse_calendar(calendar)
    date_range = parsed.agg(
        *named(dates="sequence(min(calendar_date), max(calendar_date))")
    )
    spine = (
        date_range.select(*named(calendar_date="explode(dates)"))
        .join(F.broadcast(parsed), "calendar_date", "left")
        .select(
            "calendar_date",
            *named(
                is_listed="is_trading_day IS NOT NULL",
                is_trading_day="is_trading_day IS TRUE",
            ),
        )
    )
    return _with_nth_day_after(
        spine, "calendar_date", parsed.filter("is_trading_day"), 1, "next_trading_day"
    )


def with_trading_flag(df: DataFrame, calendar: DataFrame, date_expr: str) -> DataFrame:
    """Add ``is_trading_day`` for ``date_expr``, defaulting to false for dates missing from the calendar."""
    days = parse_calendar(calendar).select("calendar_date", "is_trading_day")
    return (
        df.join(F.broadcast(days), F.expr(f"calendar_date = {date_expr}"), "left")
        .fillna({"is_trading_day": False})
        .drop("calendar_date")
    )


def trading_days_between(
    calendar: DataFrame, first_date: Column, last_date: Column
) -> Column:
    """Return the trading days in an inclusive date range as a sorted array literal."""
    days = (
        parse_calendar(calendar)
        .filter("is_trading_day")
        .filter(F.col("calendar_date").between(first_date, last_date))
    )
    date_literals = ", ".join(
        f"'{day}'" for (day,) in sorted(days.select("calendar_date").collect())
    )
    return F.expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)")


def with_settle_date(df: DataFrame, calendar: DataFrame, date_expr: str) -> DataFrame:
    """Add ``settle_date``: the second settlement day after ``date_expr``, or null if there is none."""
    days = parse_calendar(calendar).filter("is_settlement_day")
    return _with_nth_day_after(df, date_expr, days, SETTLEMENT_LAG_DAYS, "settle_date")


def _with_nth_day_after(
    df: DataFrame, date_expr: str, days: DataFrame, n: int, output_col: str
) -> DataFrame:
    """Add ``output_col``: the ``n``-th date in ``days`` strictly after ``date_expr``, or null if there is none.

    All dates from one entry of ``days`` up to, but excluding, the next map to the same result.
    Dates before the first entry are clamped to the day before it.
    """
    lookup = (
        days.agg(*named(days="sort_array(collect_list(calendar_date))"))
        .selectExpr("days", "posexplode(days) AS (i, day)")
        .selectExpr(
            "explode(sequence(coalesce(get(days, i - 1), day - 1), day - 1)) AS _date",
            f"get(days, i + {n - 1}) AS {output_col}",
        )
    )
    lower_bound = days.agg(F.date_sub(F.min("calendar_date"), 1)).scalar()
    return (
        df.withColumn("_date", F.greatest(F.expr(date_expr), lower_bound))
        .join(F.broadcast(lookup), "_date", "left")
        .drop("_date")
    )
