"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing for NULL inside a hashed key.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# A time text counts only when it is a real calendar date, optionally
# followed by a valid time of day.
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """A quality flag: a predicate that meets NULL is false."""
    return F.coalesce(predicate, F.lit(False))


def ts_lit(value: _dt.datetime) -> Column:
    """A timestamp literal read in the session zone (UTC)."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def date_lit(value) -> Column:
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.to_date(F.lit(value.isoformat()))


def parse_time_text(c) -> Column:
    """Parse exported time text as UTC; anything but a real date is NULL.

    '' , 'N/A', '31/12/2017 14:22' and '2018-02-30 10:15:00' all give NULL.
    """
    c = col(c)
    return F.when(
        c.rlike(_TIME_TEXT),
        F.coalesce(
            F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
            F.try_to_timestamp(c, F.lit("yyyy-MM-dd")),
        ),
    )


def unparsable(raw, parsed) -> Column:
    """Text present (empty string included) that did not parse."""
    return flag(col(raw).isNotNull() & col(parsed).isNull())


def pad_postal(c) -> Column:
    """Numeric postal prefix as 5-character text, zero-padded (longer ones cut)."""
    return F.lpad(col(c).cast("string"), 5, "0")


def md5_key(*parts) -> Column:
    """Hashed surrogate key: MD5 hex of the parts as text joined by '-'."""
    texts = [F.coalesce(col(p).cast("string"), F.lit(NULL_KEY_TEXT)) for p in parts]
    joined = texts[0] if len(texts) == 1 else F.concat_ws("-", *texts)
    return F.md5(joined)


def date_key(c) -> Column:
    """yyyymmdd number of the UTC date of a timestamp or date."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def money_sum(c) -> Column:
    """Exact sum of money held as DOUBLE: summed as a decimal, so the total
    does not depend on partitioning or row order (equal totals stay equal
    and thresholds and ranks are stable), then returned as DOUBLE."""
    return F.sum(col(c).cast("decimal(38,6)")).cast("double")


def money_avg(c) -> Column:
    """Exact mean of money held as DOUBLE (see ``money_sum``)."""
    return F.avg(col(c).cast("decimal(38,6)")).cast("double")


def round2(c, scale: int = 2) -> Column:
    """Round halves away from zero (on the value's shortest decimal form)."""
    return F.round(col(c), scale)


def ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when den is 0 (a NULL numerator stays NULL)."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d).otherwise(F.lit(0.0))


def pct(num, den, scale: int = 2) -> Column:
    """round(num / den × 100), NULL on a zero denominator."""
    return F.round(ratio(num, den) * 100.0, scale)


def bool01(predicate: Column) -> Column:
    """0/1 integer flag; NULL predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("long")


def first_match(pairs: Iterable[tuple[Column, str]], default: str | None) -> Column:
    """Ordered CASE: the label of the first true predicate, else default."""
    expr = None
    for pred, label in pairs:
        expr = F.when(pred, F.lit(label)) if expr is None else expr.when(pred, F.lit(label))
    return expr.otherwise(F.lit(default))


def week_of_year_sunday(d) -> Column:
    """Week number with weeks starting on Sunday (00-53), as strftime %U."""
    d = col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def year_week_label(d) -> Column:
    return F.concat(F.date_format(col(d), "yyyy"), F.lit("-W"), F.lpad(week_of_year_sunday(d).cast("string"), 2, "0"))


def year_quarter_label(d) -> Column:
    return F.concat(F.year(col(d)).cast("string"), F.lit("-Q"), F.quarter(col(d)).cast("string"))


def distinct_joined(c, sep: str = ",", limit: int | None = None) -> Column:
    """Sorted distinct non-NULL values joined by sep (NULL when none)."""
    arr = F.array_sort(F.collect_set(col(c)))
    if limit is not None:
        arr = F.slice(arr, 1, limit)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def whole_units_between(start, end, unit: str) -> Column:
    """Whole elapsed units from start to end, truncated toward zero."""
    return F.timestamp_diff(unit, col(start), col(end)).cast("long")
