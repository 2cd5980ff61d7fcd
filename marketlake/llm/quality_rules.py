"""Quality rules as a ledger of measurements and failure bits.

Every rule is evaluated once per document and leaves one bit. Policies are
named, versioned sets of rules; applying one, or asking what each of its
rules removes alone, only reads the bits, never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import read_table
from marketlake.llm.words import WHITE_SPACE, Block, byte_table, mix, per_row, window_hashes, word_blocks

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3

# Runs of ASCII letters and non-ASCII characters, so punctuation never hides a word.
NO_LETTERS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

# Words of plain insult, in any case and next to any punctuation.
INSULTS = ("idiot", "moron", "stupid", "scum", "trash", "worthless", "disgusting", "pathetic", "loser", "hate")

# Bounds of what toxic words are learned from: texts of each label per
# language, and the word forms kept.
SAMPLE_TEXTS = 2000
TOXIC_FORMS = 20_000
# A form is toxic if it stands in so many toxic texts, and so many times as
# often in toxic texts as in others.
TOXIC_TEXTS = 4
TOXIC_RATIO = 10
# Besides whole words, forms are their first bytes, which inflections share.
STEM_BYTES = range(4, 9)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_insults", "n_toxic_words")

# Bit i of failed_rules belongs to the i-th rule. Append new rules; never reorder.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("short_words", "word_chars < 3 * n_words"),
    ("long_words", "word_chars > 12 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines and n_dup_lines > 1"),
    ("insults", "200 * n_insults > n_words and n_insults > 1"),
    ("toxic_words", "200 * n_toxic_words > n_words and n_toxic_words > 1"),
)

POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_few_words", "repeated_words"),
    "web-1": ("too_few_words", "repeated_words", "many_symbols", "short_words", "long_words", "repeated_lines"),
    "web-2": ("too_few_words", "repeated_words", "many_symbols", "short_words", "long_words", "repeated_lines", "insults"),
    "web-3": ("too_few_words", "repeated_words", "many_symbols", "short_words", "long_words", "repeated_lines", "insults", "toxic_words"),
}


def policy_mask(policy: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, bits: str = "failed_rules") -> Column:
    """Whether a ledger row fails no rule of ``policy``."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policy))) == 0


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys that occur more than once, and of all but the first of each."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    shared[order], later[order] = same[1:] | same[:-1], same[:-1]
    return shared, later


def _in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix(hashes + (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _forms(block: Block, table: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of all words of a block, then of each length of their beginnings.

    A word shorter than that length has 0.
    """
    yield block.hashes.view(np.int64)
    stem = np.zeros(len(block.starts), np.uint64)
    for size in range(1, STEM_BYTES.stop):
        at = block.starts + size - 1
        long_enough = at < block.ends
        stem = mix(stem + table[block.data[np.where(long_enough, at, block.starts)]])
        if size in STEM_BYTES:
            yield np.where(long_enough, stem, 0).view(np.int64)


def _form_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a batch each form stands."""
    letters = byte_table(NO_LETTERS)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for block in word_blocks(batch.column(0), letters):
            for forms in _forms(block, letters):
                # Once per text, however often it repeats the form.
                order = np.lexsort((block.rows, forms))
                form, row = forms[order], block.rows[order]
                new = np.ones(len(form), bool)
                new[1:] = (form[1:] != form[:-1]) | (row[1:] != row[:-1])
                new &= form != 0
                found, which = np.unique(form[new], return_inverse=True)
                bad = np.bincount(which, toxic[block.first_row + row[new]], len(found)).astype(np.int64)
                counts = np.bincount(which, minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(bad), pa.array(counts - bad)], ["form", "toxic", "other"])


def learn_toxic_forms(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> np.ndarray:
    """Sorted hashes of the words and word beginnings that mark toxic texts.

    ``labels`` has the key and ``toxic``, 0 or 1. Learns from at most
    ``SAMPLE_TEXTS`` different texts of each label in each language, chosen by
    hash. A null language is one of its own.
    """
    known = labels.where("toxic is not null").select(F.col(key).alias("id"), (F.col("toxic") != 0).alias("toxic"))
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.xxhash64(text).alias("content"))
    # Copies of a text would make each of its words look frequent.
    distinct = rows.join(known, "id").groupBy("lang", "toxic", "content").agg(F.min("id").alias("id"))
    rank = F.row_number().over(Window.partitionBy("lang", "toxic").orderBy("content"))
    chosen = distinct.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS).select("id", "toxic")
    # Few rows, as the sample is bounded.
    sample = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("text", "toxic")
    size = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    counts = sample.mapInArrow(_form_counts, "form long, toxic long, other long").groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    often = F.col("toxic") * size.get(False, 0) >= TOXIC_RATIO * (F.col("other") + 1) * size.get(True, 0)
    marking = counts.where((F.col("toxic") >= TOXIC_TEXTS) & often).orderBy(F.desc("toxic"), "other", "form").limit(TOXIC_FORMS)
    return np.sort(np.array([r.form for r in marking.select("form").collect()], np.int64))


def _listed(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``listed``."""
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def _toxicity(block: Block, table: np.ndarray, insults: np.ndarray, toxic_forms: np.ndarray) -> list[np.ndarray]:
    toxic = np.zeros(len(block.hashes), bool)
    if len(toxic_forms):
        for forms in _forms(block, table):
            toxic |= _listed(forms, toxic_forms)
    return [per_row(np.isin(block.hashes, insults), block.bounds), per_row(toxic, block.bounds)]


def _measure(block: Block, lines: Block) -> list[np.ndarray]:
    rows, size = block.rows, np.diff(block.offsets)

    def bytes_where(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), block.offsets))

    kinds = np.zeros(256, np.uint8)
    kinds[0x80:0xC0] = 1  # bytes that continue a character
    kinds[np.frombuffer(WHITE_SPACE, np.uint8)] = 1
    kinds[np.frombuffer(SYMBOLS, np.uint8)] = 2
    kind = kinds[block.data]

    windows = window_hashes(block.hashes, REPEAT_WIDTH)
    first = rows[: len(windows)]
    whole = np.flatnonzero(first == rows[REPEAT_WIDTH - 1 :][: len(windows)])
    shared = whole[_repeats(_in_row(windows[whole], first[whole]))[0]]
    repeated = np.zeros(len(rows), bool)
    for i in range(REPEAT_WIDTH):
        repeated[shared + i] = True

    worded = np.searchsorted(block.starts, lines.starts) < np.searchsorted(block.starts, lines.ends)
    later = np.zeros(len(worded), bool)
    later[worded] = _repeats(_in_row(lines.hashes[worded], lines.rows[worded]))[1]
    return [
        np.diff(block.bounds),
        size - bytes_where(kind == 1),
        bytes_where(kind == 2),
        per_row(later, lines.bounds),
        per_row(repeated, block.bounds),
        per_row(worded, lines.bounds),
    ]


def _measures(toxic_forms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, whole_lines, letters = byte_table(WHITE_SPACE, fold_case=False), byte_table(b"\n", fold_case=False), byte_table(NO_LETTERS)
        insults = np.concatenate([b.hashes for b in word_blocks(pa.array(INSULTS), letters)])
        for batch in batches:
            blocks = zip(*(word_blocks(batch.column(1), table) for table in (words, whole_lines, letters)), strict=True)
            found = [_measure(a, b) + _toxicity(c, letters, insults, toxic_forms) for a, b, c in blocks]
            columns = [np.concatenate(parts).astype(np.int64) for parts in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", *MEASURES])

    return measure


def quality_ledger(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[tuple[str, str]] = RULES, toxic_forms: np.ndarray | None = None
) -> DataFrame:
    """Measurements of every whole text and ``failed_rules``, a bit per failed rule.

    Words are runs without ASCII white space. ``word_chars`` counts their
    characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words
    in 3-word windows found twice or more. ``n_toxic_words`` counts words with
    a form in ``toxic_forms``, as learned by ``learn_toxic_forms``; without
    them it is 0. A null or empty text has 0 of all.
    One row per row of ``docs``; its other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    measured = rows.mapInArrow(_measures(np.zeros(0, np.int64) if toxic_forms is None else toxic_forms), f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = sum((F.expr(condition).cast("long") * F.lit(1 << i) for i, (_, condition) in enumerate(rules)), F.lit(0).cast("long"))
    return measured.withColumn("failed_rules", bits).withColumnRenamed("id", key)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those only it removes.

    Documents are first counted per bit pattern, so the work after one pass
    over the ledger does not depend on its size.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).agg(F.count("*").alias("documents"))
    bit = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bit[r]).cast("long").alias("bit")) for r in POLICIES[policy]))).alias("r")
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "documents", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(failed, F.col("documents")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("removed_alone"),
        )
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and web policies."""
    docs = read_table(spark, sf_dir, "documents")
    ledger = quality_ledger(docs, toxic_forms=learn_toxic_forms(docs, read_table(spark, sf_dir, "labels")))
    return ledger.select("doc_id", *MEASURES[:5], "n_toxic_words", (~passes("base-1")).alias("base_failed"), passes("web-3").alias("kept"), "failed_rules")
