"""Language of whole texts by cross-parsing against labelled text.

For each language, a suffix automaton holds frequent words of labelled
texts. A text is parsed greedily into the longest phrases that occur there;
the language whose phrases are fewest, after normalising for the amount of
text learned, wins. Phrases end with their word, so each distinct word is
parsed once per Python worker and a text's phrases are a sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, worker_value
from marketlake.llm.words import Block, byte_table, word_blocks

UNKNOWN = "und"
# Bounds of what is learned from, per language.
SAMPLE_TEXTS = 1000
SAMPLE_WORDS = 4000
CACHED_WORDS = 1 << 18

# Words are runs of ASCII letters and non-ASCII characters.
SEPARATORS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text``."""
    moves: list[dict[str, int]] = [{}]
    longest, link = [0], [-1]
    last = 0
    for char in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and char not in moves[at]:
            moves[at][char] = new
            at = link[at]
        if at >= 0:
            to = moves[at][char]
            if longest[to] == longest[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                longest.append(longest[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(char) == to:
                    moves[at][char] = copy
                    at = link[at]
        last = new
    return moves


def count_phrases(moves: list[dict[str, int]], word: str) -> int:
    """Longest matches, one after the other, that make up ``word``; an unseen
    character is a phrase."""
    phrases, state = 1, 0
    for char in word:
        after = moves[state].get(char)
        if after is None:
            phrases += state != 0
            after = moves[0].get(char, 0)
            phrases += after == 0
        state = after
    return phrases


def frequent_words(labelled: DataFrame, key: str, text: str, lang: str) -> dict[str, list[str]]:
    """The words of each language that most texts of a bounded sample hold."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = labelled.select(F.col(key).alias("id"), F.col(lang).alias("lang")).withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS)
    # At most SAMPLE_TEXTS rows per language.
    texts = labelled.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen.drop("rank")), "id")
    # A word counts once per text, so a long text in mixed languages weighs little.
    words = texts.select("lang", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where("word != ''")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = words.groupBy("lang", "word").agg(F.count("*").alias("n")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_WORDS)
    found: dict[str, list[str]] = {}
    for row in top.orderBy("lang", "rank").collect():
        found.setdefault(row.lang, []).append(row.word)
    return found


class _Phrases:
    """Letters and normalised phrases per language of each distinct word."""

    def __init__(self, words: dict[str, list[str]]):
        texts = [" " + " ".join(listed) + " " for listed in words.values()]
        self.automata = [suffix_automaton(text) for text in texts]
        self.weights = [log2(len(text)) for text in texts]
        self.places: dict[int, int] = {}
        self.costs = np.zeros((CACHED_WORDS, len(texts) + 1), np.float32)

    def look_up(self, distinct: np.ndarray, first: np.ndarray, block: Block) -> np.ndarray:
        """A row per distinct word of a block; ``first`` is where it stands."""
        out = np.zeros((len(distinct), self.costs.shape[1]))
        at = np.array([self.places.get(value, -1) for value in distinct.tolist()], np.int64)
        out[at >= 0] = self.costs[at[at >= 0]]
        for i in np.flatnonzero(at < 0):
            out[i] = self.of(block.data[block.starts[first[i]] : block.ends[first[i]]].tobytes())
            if len(self.places) == CACHED_WORDS:
                self.places.clear()
            place = self.places[int(distinct[i])] = len(self.places)
            self.costs[place] = out[i]
        return out

    def of(self, word: bytes) -> tuple[float, ...]:
        letters = "".join(filter(str.isalpha, word.decode("utf-8", "ignore").lower()))
        if not letters:
            return (0.0,) * (len(self.automata) + 1)
        return (len(letters), *(weight * count_phrases(moves, f" {letters} ") for moves, weight in zip(self.automata, self.weights, strict=True)))


def identify_languages(docs: DataFrame, learned_from: Column, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Predict the language of every whole text.

    Learns from rows with a ``lang`` for which ``learned_from`` holds; a
    prediction sees the text alone. Returns the key, ``lang_pred``, ``score``
    (0 to 1: how far the second-best language needs more phrases) and
    ``phrase_letters``, the mean letters of a phrase in the language chosen:
    near 1, the text is in none of those learned. A text that is null or has
    no letter is ``und`` with score 0, and so is every text if nothing was
    learned. Of equal languages the first by name
    wins. One row per row of ``docs``.
    """
    labelled = docs.where(learned_from & F.col(lang).isNotNull() & F.col(text).isNotNull())
    learned = tuple((name, tuple(words)) for name, words in frequent_words(labelled, key, text, lang).items())
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, table = worker_value(("phrases", shared.value), lambda: _Phrases(dict(shared.value))), byte_table(SEPARATORS)
        names = np.array([name for name, _ in shared.value] + [UNKNOWN], object)
        for batch in batches:
            best, score, spans = [], [], []
            for block in word_blocks(batch.column(1), table):
                sums = np.zeros((len(block.bounds) - 1, len(names)))
                distinct, first, word = np.unique(block.hashes, return_index=True, return_inverse=True)
                costs = phrases.look_up(distinct, first, block)
                for i in range(len(names)):
                    total = np.r_[0.0, np.cumsum(costs[word, i])]
                    sums[:, i] = total[block.bounds[1:]] - total[block.bounds[:-1]]
                letters, needed = sums[:, 0], sums[:, 1:]
                known = (letters > 0) & (needed.shape[1] > 0)
                order = np.argsort(needed, axis=1, kind="stable") if needed.shape[1] else np.zeros((len(sums), 1), int)
                low = np.take_along_axis(needed, order[:, :2], axis=1) if needed.shape[1] else np.zeros((len(sums), 1))
                margin = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9) if low.shape[1] > 1 else np.ones(len(sums))
                best.append(np.where(known, order[:, 0], len(names) - 1))
                score.append(np.where(known, np.clip(margin, 0, 1), 0.0))
                spans.append(np.where(known, letters * np.append(phrases.weights, 0.0)[order[:, 0]] / np.maximum(low[:, 0], 1e-9), 0.0))
            chosen = np.concatenate(best) if best else np.zeros(0, int)
            columns = [pa.array(np.concatenate(part) if part else np.zeros(0)) for part in (score, spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[chosen], pa.string()), *columns], ["id", "lang_pred", "score", "phrase_letters"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, phrase_letters double").withColumnRenamed("id", key)


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of all documents that is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    found = identify_languages(read_table(spark, sf_dir, "documents"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
