"""Numbering the rows of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_steps(
    df: DataFrame,
    group: str,
    step: Column,
    order: Sequence[Column],
    name: str,
    descending: bool = False,
    ties: bool = False,
    size: str | None = None,
) -> DataFrame:
    """``row_number()`` within ``group``, or ``rank()`` with ``ties``.

    A group, such as all rows without a buyer, may hold most of the rows, so
    no task gets it whole. ``step`` is a coarse value of the sort key, such as
    the day of a time. A task numbers the rows of one step by ``order`` and
    adds the rows of earlier steps, known from a table of counts. Steps are
    ``descending`` or not, as ``order`` is; NULLs come last or first.
    ``size`` names a column for the number of rows in the group.
    """
    by_step = (F.desc_nulls_last if descending else F.asc_nulls_first)("_at.step")
    whole = Window.partitionBy("_at.group")
    earlier = whole.orderBy(by_step).rowsBetween(Window.unboundedPreceding, -1)
    # Structs are equal where the same fields are NULL, so the numbering and the
    # join with the counts use one key, and the rows are shuffled once for both.
    placed = df.withColumn("_place", F.struct(F.col(group).alias("group"), step.alias("step")))
    counts = placed.groupBy(F.col("_place").alias("_at")).agg(F.count("*").alias("_n"))
    counts = counts.withColumns({"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "_size": F.sum("_n").over(whole)})
    within = (F.rank() if ties else F.row_number()).over(Window.partitionBy("_place").orderBy(*order))
    numbered = placed.withColumn("_within", within).join(counts, F.col("_place") == F.col("_at"))
    sizes = [F.col("_size").alias(size)] if size else []
    return numbered.select(*df.columns, (F.col("_before") + F.col("_within")).cast("long").alias(name), *sizes)
