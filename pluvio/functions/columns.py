"""Scalar column expressions and the fixed names of the rainfall measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar months in order; month number is the 1-based position.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
ANNUAL = "annual"
# The four seasons: Jan-Feb, Mar-May, Jun-Sep (the monsoon) and Oct-Dec.
SEASON_MONTHS = {
    "jan_feb": ["jan", "feb"],
    "mar_may": ["mar", "apr", "may"],
    "jun_sep": ["jun", "jul", "aug", "sep"],
    "oct_dec": ["oct", "nov", "dec"],
}
SEASONS = list(SEASON_MONTHS)
MONSOON = "jun_sep"
# The 17 measures of a wide yearly row, in table order.
MEASURES = MONTHS + [ANNUAL] + SEASONS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that averages and extremes skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_even(c: str | Column, decimals: int) -> Column:
    """Round half to even at `decimals` places, as pandas and NumPy do.

    `rint` on the scaled value matches NumPy's rounding of binary doubles;
    Spark's `round` (half up) and `bround` (half even on the decimal text) do not.
    """
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def year_to_date(c: str | Column) -> Column:
    """Year number to 1 January of that year."""
    return F.make_date(_col(c), F.lit(1), F.lit(1))


def year_end(c: str | Column) -> Column:
    """Year number to 31 December of that year."""
    return F.make_date(_col(c), F.lit(12), F.lit(31))


def date_to_year(c: str | Column) -> Column:
    return F.year(_col(c))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-NULL.

    NULL, never an error, with fewer than two pairs or a constant side:
    Spark's `corr` raises on a zero deviation under ANSI mode.
    """
    both = _col(x).isNotNull() & _col(y).isNotNull()
    xs = F.when(both, _col(x))
    ys = F.when(both, _col(y))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of a (year, month); months outside 1..12 roll into adjacent years."""
    idx = _col(year) * 12 + _col(month) - 1
    return F.make_date(F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"), F.lit(1))


def period_end_micros(year: str | Column, month: str | Column) -> Column:
    """Microseconds since the epoch of the first UTC instant after a reported month."""
    nxt = month_start(year, _col(month) + 1)
    return F.unix_date(nxt).cast("long") * F.lit(86_400_000_000)


def days_in_month(year: str | Column, month: str | Column) -> Column:
    """Days of a calendar month, 29 for February of a leap year; NULL for a bad month."""
    y = _col(year)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    # Days per month, January to December, in a common year.
    common = F.array(*[F.lit(d) for d in (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)])
    m = _col(month)
    base = F.when((m >= 1) & (m <= 12), F.try_element_at(common, m.cast("int")))
    return F.when((m == 2) & leap, F.lit(29)).otherwise(base)


def mean_round_even(c: str | Column, decimals: int = 2, data_decimals: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half to even at `decimals`, exactly.

    Values are summed as whole units of their own precision (`data_decimals`, or
    `decimals` if that is finer), and only the mean is rounded, with integer arithmetic, so the result does not depend on
    summation order or partitioning. NULL when there are no values.
    """
    scale, finer = 10**decimals, 10 ** max(0, data_decimals - decimals)
    units = F.sum(F.round(_col(c) * F.lit(float(scale * finer))).cast("long"))
    count = F.count(_col(c))
    n = count * finer
    r = F.pmod(units, n)
    q = (units - r) / n
    q = q.cast("long")
    up = (F.lit(2) * r > n) | ((F.lit(2) * r == n) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(count > 0, (q + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("double") / F.lit(float(scale)))
