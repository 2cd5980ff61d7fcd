"""Finding benchmark passages in training texts by winnowing.

Of the hashes of the 5-word runs in a 10-word window, the smallest is the
window's fingerprint. Equal windows have equal fingerprints, so every shared
span of 10 words or more is found. Texts are first held against a bit table
of the benchmark's fingerprints, whose size is fixed; what remains is joined
on the fingerprint and extended to whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bittable import bit_table, maybe_present
from marketlake.llm.common import read_table
from marketlake.llm.words import Block, byte_table, window_hashes, word_blocks

WINDOW = 10
GRAM = 5

SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _windows(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word within the row, fingerprint and hash of every window of ``width`` words."""
    hashes, rows = block.hashes, block.rows
    count = max(0, len(hashes) - width + 1)
    if width < WINDOW:
        prints = window_hashes(hashes, width, seed=1)
    else:
        grams = window_hashes(hashes, GRAM)
        prints = grams[:count]
        for i in range(1, width - GRAM + 1):
            prints = np.minimum(prints, grams[i : i + count])
    whole = np.flatnonzero(rows[:count] == rows[width - 1 :][:count])
    row = rows[whole]
    return row, whole - block.bounds[row], prints[whole], window_hashes(hashes, width, seed=2)[whole]


def _benchmark_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An item of fewer than WINDOW words, but not none, is one window."""
    table = byte_table(SEPARATORS)
    for batch in batches:
        for block in word_blocks(batch.column(1), table):
            sizes = np.diff(block.bounds)
            for width in np.unique(np.minimum(sizes[sizes > 0], WINDOW)):
                row, _, prints, hashes = _windows(block, int(width))
                own = np.minimum(sizes[row], WINDOW) == width
                item = batch.column(0).take(pa.array(row[own] + block.first_row))
                columns = [item, pa.array(np.full(own.sum(), width, np.int32)), pa.array(prints[own].view(np.int64)), pa.array(hashes[own].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["item", "width", "print", "hash"])


def _hits(table, widths: Sequence[int]):
    """Per text a row with its word count, and a row per fingerprint that may
    be the benchmark's, with the places and hashes of its windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, words = table.value, byte_table(SEPARATORS)
        for batch in batches:
            for block in word_blocks(batch.column(1), words):
                n = np.diff(block.bounds)
                ids = np.arange(len(n))
                # The rows without a fingerprint get a key of their own each, not one for all.
                yield _rows(batch, block.first_row + ids, n, np.zeros(len(n), np.int32), ids.astype(np.int64), np.arange(len(n) + 1) * 0, np.zeros((2, 0), np.int64))
                for width in widths:
                    row, start, prints, hashes = _windows(block, width)
                    kept = np.flatnonzero(maybe_present(bits, prints))
                    kept = kept[np.lexsort((prints[kept], row[kept]))]
                    row, start, prints, hashes = row[kept], start[kept], prints[kept], hashes[kept]
                    heads = np.flatnonzero(np.r_[len(row) > 0, (np.diff(row) != 0) | (prints[1:] != prints[:-1])][: len(row)])
                    places = np.stack([start, hashes.view(np.int64)])
                    yield _rows(batch, block.first_row + row[heads], np.zeros(len(heads), np.int64), np.full(len(heads), width, np.int32), prints[heads].view(np.int64), np.r_[heads, len(row)], places)

    return find


def _rows(batch, rows, n_words, width, prints, bounds, places) -> pa.RecordBatch:
    starts, hashes = (pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(p, pa.int64())) for p in places)
    columns = [batch.column(0).take(pa.array(rows)), pa.array(n_words, pa.int64()), pa.array(width, pa.int32()), pa.array(prints, pa.int64()), starts, hashes]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_words", "width", "print", "starts", "hashes"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of every text that lie in a benchmark window, and the items they come from.

    Words are runs of a-z, 0-9 and non-ASCII characters, with A-Z lower-cased.
    Returns the key, ``n_words``, ``spans`` (start and length in words of each
    window found) and ``items`` (distinct, as sorted strings). A null or
    empty text has no words, an item without words no window; a null item id
    marks words but is not listed. Keys must be unique.
    """
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    windows = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).mapInArrow(_benchmark_windows, f"item {item_kind}, width int, print long, hash long")
    widths = sorted(row.width for row in windows.select("width").distinct().collect())

    table = docs.sparkSession.sparkContext.broadcast(bit_table(windows.select("print")))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = rows.mapInArrow(_hits(table, widths), f"id {kind}, n_words long, width int, print long, starts array<long>, hashes array<long>")
    known = windows.groupBy("width", "print", "item").agg(F.collect_set("hash").alias("known"))

    same = F.filter(F.arrays_zip("starts", "hashes"), lambda w: F.array_contains(F.col("known"), w["hashes"]))
    spans = F.transform(same, lambda w: F.struct(w["starts"].alias("start"), F.col("width").alias("length")))
    joined = found.join(known, ["width", "print"], "left").select("id", "n_words", "item", spans.alias("spans"))
    return (
        joined.groupBy("id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.collect_set(F.when(F.size("spans") > 0, F.col("item").cast("string")))).alias("items"),
        )
        .withColumnRenamed("id", key)
    )


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document shared with the benchmark, and a digest of the items."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(hit).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
