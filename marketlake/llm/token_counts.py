"""Token counts of whole texts through a two-tier table of unit lengths.

Tier one holds frequent space-delimited units, found on a bounded sample of
the texts. They are encoded once on the driver and broadcast; the table's
size is bounded. Tier two is a cache in each Python worker that encodes a
unit on first sight. Units are looked up where their text is read and are
never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, tokenizer_file
from marketlake.llm.tokens import Tokenizer, UnitLengths, worker_tokenizer

FREQUENT_UNITS = 1 << 15
# About how many texts the frequent units are learned from.
SAMPLE_TEXTS = 1000


def frequent_units(docs: DataFrame, text: str = "text", size: int = FREQUENT_UNITS) -> list[str]:
    """At most ``size`` units that stand twice or more in a sample of the texts,
    the commonest first.

    The list only decides what is encoded ahead of time, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(unit for value in batch.column(0).to_pylist() if value for unit in value.split(" "))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["unit", "n"])

    sample = docs.select(text).sample(min(1.0, SAMPLE_TEXTS / max(1, docs.count())), seed=1)
    total: Counter[str] = Counter()
    for row in sample.mapInArrow(count, "unit string, n long").toLocalIterator():
        total[row.unit] += row.n
    return sorted((unit for unit, n in total.items() if n > 1), key=lambda unit: (-total[unit], unit))[:size]


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text under ``tokenizer``.

    Returns the key, ``n_bytes``, ``n_tokens`` and ``over_limit``
    (``n_tokens`` above ``limit``), one row per row of ``docs``. A null or
    empty text has 0 of both. Repeated rows are counted each; other columns
    of ``docs`` are ignored. The file ``tokenizer`` must lie at the same path
    on every machine.
    """
    model = Tokenizer(tokenizer)
    lengths = UnitLengths(model, {})
    units = frequent_units(docs, text) if model.special is not None else []
    table = docs.sparkSession.sparkContext.broadcast({unit: lengths.measure(unit) for unit in units})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = UnitLengths(worker_tokenizer(tokenizer), table.value)
        for batch in batches:
            counts = [lengths.total(t) if t else 0 for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text).alias("text"))
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents under the byte-level 50k vocabulary."""
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
