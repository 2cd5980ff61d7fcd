"""A bit table of fixed size that tells which hashes are surely absent."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** TABLE_BITS bits are 8 MB, however many hashes go in.
TABLE_BITS = 26
_PAGE_BITS = 16


def _page(slots: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(1 << _PAGE_BITS, bool)
    bits[slots["slot"].to_numpy() % (1 << _PAGE_BITS)] = True
    return pd.DataFrame({"page": [slots["slot"].iloc[0] >> _PAGE_BITS], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def bit_table(hashes: DataFrame) -> np.ndarray:
    """The table of the 64-bit hashes in the only column of ``hashes``."""
    slots = hashes.select(F.shiftrightunsigned(hashes.columns[0], 64 - TABLE_BITS).alias("slot")).distinct()
    table, page = np.zeros(1 << (TABLE_BITS - 3), np.uint8), 1 << (_PAGE_BITS - 3)
    for row in slots.groupBy(F.shiftright("slot", _PAGE_BITS)).applyInPandas(_page, "page long, bits binary").toLocalIterator():
        table[row.page * page : (row.page + 1) * page] = np.frombuffer(row.bits, np.uint8)
    return table


def maybe_present(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash is surely not in the table."""
    slot = (hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def may_be_listed(key: str, keys: DataFrame) -> Column:
    """False for rows whose ``key`` is surely not in the only column of ``keys``.

    A filter with it lets a join see only the rows it may need, so that the
    texts of all others are never shuffled.
    """
    table = keys.sparkSession.sparkContext.broadcast(bit_table(keys.select(F.xxhash64(keys.columns[0]))))

    @F.pandas_udf("boolean")
    def listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(maybe_present(table.value, hashes.to_numpy()))

    return listed(F.xxhash64(key))


def without_rows(rows: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the stored table ``rejected``."""
    listed = may_be_listed(key, rejected.select(key))
    return rows.where(~listed).unionByName(rows.where(listed).join(rejected.select(key), key, "left_anti").select(*rows.columns))
