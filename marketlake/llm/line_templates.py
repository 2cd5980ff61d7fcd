"""Dropping boilerplate lines found by a log-template tree.

A line is parsed to a fixed depth: by its number of words, then by its first
words. Words with a digit are variable fields from the start. Lines in the
same leaf whose words mostly agree become one template, in which the words
that differ are variable too. A template that recurs across documents is
boilerplate, and its lines are dropped from all of them.

Program text repeats short lines, as "else:", by its nature. So in a text that
is mostly code only comments are parsed, and lines without a letter never are.

Copies of one document repeat all their lines without any being boilerplate.
So a document that shares most of its words, line by line, with an earlier one
counts as that one: copies and near copies together are one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marketlake.llm.bittable import bit_table, maybe_present
from marketlake.llm.common import free_worker, pinned, read_table

LEADING_WORDS = 3
MIN_DOCUMENTS = 5
# Short lines, as "Yes.", recur by chance, so they must stand in more documents.
# Scripts without spaces write whole sentences as one word, hence the bytes.
SHORT_WORDS = 3
SHORT_BYTES = 24
SHORT_FACTOR = 4
SAME_WORDS = 0.7
# A document with more than this share of its words in lines of another is its copy.
COPIED_WORDS = 2 / 3
_DIGIT = re.compile(r"\d")
_LETTER = re.compile(r"[^\W\d_]")
# Lines as programs have them: indented, ended by one of these, an import, or
# with a call or an assignment.
_CODE_ENDS = ("{", "}", "(", ")", "[", "]", ":", ";", ",")
_CODE_STARTS = ("import ", "from ", "#include", "using ", "package ")
_STATEMENT = re.compile(r"\w\(|\S\s*[-+*/|&]?=\s*\S")
_COMMENTS = ("#", "//", "*", "/*", "--", ";")
_FIELD = "*"


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63


def _words(line: str) -> list[str]:
    words = line.split()
    return [_FIELD if _DIGIT.search(w) else w for w in words] if _DIGIT.search(line) else words


def _is_comment(line: str) -> bool:
    line = line.lstrip()
    return line.startswith(_COMMENTS) and not line.startswith("#include")


def _is_code(lines: list[str]) -> bool:
    """Whether more than half of several non-empty lines are a program's."""
    written = coded = 0
    for line in lines:
        bare = line.strip()
        if bare:
            written += 1
            statement = ("(" in bare or "=" in bare) and _STATEMENT.search(bare)
            coded += bool(bare.endswith(_CODE_ENDS) or bare.startswith(_CODE_STARTS + _COMMENTS) or line.startswith(("  ", "\t")) or statement)
    return written > 1 and 2 * coded > written


def _parsed(text: str) -> dict[str, tuple[int, int, list[str]]]:
    """Leaf, hash and words of each distinct line that may be boilerplate."""
    found = {}
    lines = text.split("\n")
    code = _is_code(lines)
    for line in lines:
        if line in found or not _LETTER.search(line) or (code and not _is_comment(line)):
            continue
        if words := _words(line):
            if len(words) < SHORT_WORDS and set(words) == {_FIELD}:
                words = line.split()  # nothing but numbers, which say no more than themselves
            found[line] = (_hash(f"{len(words)} {' '.join(words[:LEADING_WORDS])}"), _hash(" ".join(words)), words)
    return found


def _is_short(words: list[str]) -> bool:
    return len(words) < SHORT_WORDS and len(" ".join(words).encode("utf-8", "surrogatepass")) < SHORT_BYTES


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct line of each text: its leaf, hash, share of the text's words, and whether it is short."""
    free_worker()
    for batch in batches:
        rows, columns = [], ([], [], [], [])
        for row, text in enumerate(batch.column(1).to_pylist()):
            lines = {line: (leaf, len(words), _is_short(words)) for leaf, line, words in _parsed(text).values()} if text else {}
            total = sum(size for _, size, _ in lines.values())
            for line, (leaf, size, short) in lines.items():
                rows.append(row)
                for column, value in zip(columns, (leaf, line, size / total, short), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], ["id", "leaf", "line", "share", "short"])


def _variants(table):
    """Words, as hashes, of the distinct lines whose leaf may be a frequent one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column(0).to_pylist():
                for leaf, line, words in _parsed(text).values() if text else ():
                    if line not in found:
                        found[line] = (leaf, words)
            leaves = np.array([leaf for leaf, _ in found.values()], np.int64)
            kept = maybe_present(table.value, leaves)
            rows = [(leaf, line, [_hash(w) for w in words]) for (line, (leaf, words)), keep in zip(found.items(), kept, strict=True) if keep]
            leaf, line, words = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int64()), pa.array(line, pa.int64()), pa.array(words, pa.list_(pa.int64()))], ["leaf", "line", "words"])

    return find


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The template of each line, from lines sorted by leaf.

    A line joins the template of its leaf with which most of its words agree;
    the words that differ become variable. Else it starts a template.
    """
    field = _hash(_FIELD)
    leaf, names, words = None, [], np.zeros((0, 0), np.int64)
    for batch in batches:
        chosen = []
        for at, line, own in zip(batch.column("leaf").to_pylist(), batch.column("line").to_pylist(), batch.column("words").to_pylist(), strict=True):
            own = np.array(own, np.int64)
            if at != leaf or words.shape[1] != len(own):
                leaf, names, words = at, [], np.zeros((0, len(own)), np.int64)
            same = (words == own).sum(axis=1)
            best = int(same.argmax()) if len(same) else -1
            if best >= 0 and same[best] >= SAME_WORDS * len(own):
                words[best][words[best] != own] = field
            else:
                best = len(names)
                names.append(line)
                words = np.vstack([words, own])
            chosen.append(names[best])
        yield pa.RecordBatch.from_arrays([batch.column("line"), pa.array(chosen, pa.int64())], ["line", "template"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, dropped = [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist(), strict=True):
            if text and drop:
                drop, parsed, lines = set(drop), _parsed(text), text.split("\n")
                kept = [line for line in lines if line not in parsed or parsed[line][1] not in drop]
                texts.append("\n".join(kept))
                dropped.append(len(lines) - len(kept))
            else:
                texts.append(text)
                dropped.append(0)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(dropped, pa.int64())], ["id", "text", "n_dropped"])


def recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``id`` and ``line``, a hash, of every line whose template recurs.

    A template recurs if at least ``min_documents`` documents hold it, where
    copies and near copies of a document count once. Short lines need
    ``SHORT_FACTOR`` times as many.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    lines = pinned(texts.mapInArrow(_lines, f"id {kind}, leaf long, line long, share double, short boolean"))
    shared = pinned(lines.groupBy("leaf").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1"))
    table = docs.sparkSession.sparkContext.broadcast(bit_table(shared.where(F.col("n") >= min_documents).select("leaf")))
    # More than half of the words can be shared with one document only.
    copied = lines.join(shared, "leaf").groupBy("id", "first").agg(F.sum("share").alias("share"))
    copies = copied.where((F.col("share") > COPIED_WORDS) & (F.col("first") != F.col("id"))).select("id", "first")

    variants = texts.select("text").mapInArrow(_variants(table), "leaf long, line long, words array<long>")
    variants = variants.groupBy("leaf", "line").agg(F.first("words").alias("words"))
    templates = variants.repartition("leaf").sortWithinPartitions("leaf", "line").mapInArrow(_templates, "line long, template long")
    placed = pinned(lines.join(templates, "line").select("id", "line", "short", "template"))
    originals = placed.join(copies, "id", "left").select("template", "short", F.coalesce("first", "id").alias("original"))
    needed = F.when(F.col("short"), SHORT_FACTOR * min_documents).otherwise(min_documents)
    recurring = originals.groupBy("template").agg(F.countDistinct("original").alias("documents"), F.max("short").alias("short")).where(F.col("documents") >= needed)
    return placed.join(recurring.select("template"), "template").select("id", "line").distinct()


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The key, ``text`` without boilerplate lines, and ``n_dropped`` lines.

    One row per row of ``docs``, whose keys are unique. Lines without a letter
    and lines of program text always stay. A null text stays null; a text of boilerplate alone becomes
    empty. Other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    drops = recurring_lines(docs, key, text, min_documents).groupBy("id").agg(F.collect_list("line").alias("drop"))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(drops, "id", "left")
    return texts.mapInArrow(_without, f"id {kind}, text string, n_dropped long").select(F.col("id").alias(key), F.col("text").alias(text), "n_dropped")


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the lines of recurring templates dropped."""
    return drop_recurring_lines(read_table(spark, sf_dir, "documents"))
