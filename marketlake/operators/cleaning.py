"""Generic cleaning operators usable on any table.

``dedupe_best`` keeps the best row per key with a grouped aggregate of a
struct (sort keys first, then every column) instead of a ranking window:
the aggregate combines map-side, so a key that holds a large share of all
rows is reduced before the shuffle rather than landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import col, flag, parse_time_text, pad_postal, unparsable


def asc(c) -> Column:
    """Sort key: smallest first, NULL before any value."""
    return col(c)


def nulls_last(c) -> Column:
    """Sort key: NULL after every value (use before ``asc``/``desc_num``)."""
    return col(c).isNull()


def desc_num(c) -> Column:
    """Sort key: largest number or latest time first (NULL first; pair with ``nulls_last``)."""
    c = col(c)
    return -c


def desc_time(c) -> Column:
    return -F.unix_micros(col(c))


def dedupe_best(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[Column],
    dup_col: str = "had_duplicates",
    largest: bool = False,
) -> DataFrame:
    """One row per key value: the first row by ``prefer`` (or the last, with
    ``largest``), ties broken by every remaining column, so the choice is
    deterministic. NULL key parts group together. Adds ``dup_col``: the key
    occurred in more than one row.
    """
    rest = [c for c in df.columns if c not in keys]
    fields = [p.alias(f"_k{i}") for i, p in enumerate(prefer)] + [F.col(c) for c in rest]
    pick = (F.max if largest else F.min)(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(pick, F.count(F.lit(1)).alias("_n"))
    return out.select(
        *[F.col(k) for k in keys],
        *[F.col(f"_best.{c}").alias(c) for c in rest],
        (F.col("_n") > 1).alias(dup_col),
    )


# Rule names understood by ``flag_quality``.
def _rule_predicate(c: Column, rule: str, arg) -> Column:
    if rule == "is_null":
        return c.isNull()
    if rule == "is_empty":
        return F.trim(c) == ""
    if rule == "too_short":
        return F.length(c) < arg
    if rule == "too_long":
        return F.length(c) > arg
    if rule == "below_min":
        return c < arg
    if rule == "above_max":
        return c > arg
    if rule == "is_zero":
        return c == 0
    if rule == "is_negative":
        return c < 0
    if rule == "invalid_value":
        return ~c.isin(*arg)
    if rule == "invalid_format":
        return ~c.rlike(arg)
    if rule == "too_old":
        return c < F.lit(arg)
    if rule == "is_future":
        return c > arg if isinstance(arg, Column) else c > F.lit(arg)
    raise ValueError(f"unknown quality rule {rule!r}")


def flag_quality(df: DataFrame, rules: Mapping[str, Iterable[tuple[str, object]]]) -> DataFrame:
    """Add one boolean per (column, rule) named ``<column>_<rule>``.

    ``rules`` maps a column to (rule, argument) pairs; a rule whose test meets
    NULL is false. Bounds of 0 and string lists are honoured as given.
    """
    new = {}
    for column, column_rules in rules.items():
        for rule, arg in column_rules:
            new[f"{column}_{rule}"] = flag(_rule_predicate(F.col(column), rule, arg))
    return df.withColumns(new)


def stage_with_rules(df: DataFrame, rules: Mapping[str, Iterable[tuple[str, object]]], as_of_col: Column) -> DataFrame:
    """Config-driven staging: each configured column kept as ``<col>_raw``
    with its quality flags and an ingestion time. Repeats are kept."""
    flagged = flag_quality(df, rules)
    cols = []
    for column, column_rules in rules.items():
        cols.append(F.col(column).alias(f"{column}_raw"))
        cols.extend(F.col(f"{column}_{rule}") for rule, _ in column_rules)
    return flagged.select(*cols, as_of_col.alias("ingestion_timestamp"))


def parse_timestamps(df: DataFrame, cols: Mapping[str, str], invalid: Mapping[str, str] | None = None) -> DataFrame:
    """Parse time text columns into ``cols[raw] = parsed`` names; optional
    ``invalid[raw] = flag`` marks text present but unparsable."""
    out = df.withColumns({parsed: parse_time_text(raw) for raw, parsed in cols.items()})
    if invalid:
        out = out.withColumns({name: unparsable(raw, cols[raw]) for raw, name in invalid.items()})
    return out


def flag_event_order(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``name: (earlier, later)`` flags the later step strictly before the earlier one."""
    return df.withColumns({name: flag(F.col(later) < F.col(earlier)) for name, (earlier, later) in pairs.items()})


def normalize_postal(df: DataFrame, column: str, range_flag: str | None = None) -> DataFrame:
    """Numeric prefix to 5-character padded text; optional flag outside 1..99999."""
    out = df
    if range_flag:
        out = out.withColumn(range_flag, flag((F.col(column) < 1) | (F.col(column) > 99999)))
    return out.withColumn(column, pad_postal(column))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Replace NULL with a sentinel, then rename. Flags computed earlier keep
    seeing the value before the fill."""
    out = df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    if renames:
        out = out.withColumnsRenamed(dict(renames))
    return out


def patch_lookup(df: DataFrame, extra: DataFrame, key: str, marker: str = "is_manually_added") -> DataFrame:
    """Append manual rows whose key is absent from ``df`` (exact match)."""
    missing = extra.join(df.select(key).distinct(), on=key, how="left_anti")
    return df.withColumn(marker, F.lit(False)).unionByName(missing.withColumn(marker, F.lit(True)))
