"""Ranked lexical search with skipping by bounds on pairs of terms.

Documents are indexed in segments, a posting list per term of the queries.
The index also holds, for pairs of terms that a query puts together, the list
of documents with both and the highest score the two reach jointly. Since one
document rarely has both at their best, that is less than the sum of the two
terms' own maxima, so more lists can be skipped: if the terms left out can't
lift a document over the lowest score that still ranks, only documents in the
other lists, or in the intersection of a pair, are looked at. Results are
exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, stored
from marketlake.llm.decontamination import SEPARATORS
from marketlake.llm.words import byte_table, word_blocks

# Queries are answered in blocks of about this many terms, which bounds what
# is sent to each task.
BLOCK_TERMS = 1 << 18
# Segments searched ahead of the others, for a first lower bound of the ranks.
FIRST_SEGMENTS = 32


class Query(NamedTuple):
    """Terms as places in the vocabulary, with their weights, and how they pair up."""

    item: object
    terms: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray  # rows of the pair table; pair i joins terms 2i and 2i + 1


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = byte_table(SEPARATORS)
    for batch in batches:
        for block in word_blocks(batch.column(1), table):
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(block.rows + block.first_row)), pa.array(block.hashes.view(np.int64))], ["item", "term"])


def query_blocks(queries: DataFrame, item: str, text: str, block_terms: int = BLOCK_TERMS) -> Iterator[dict[object, np.ndarray]]:
    """Distinct terms of each item, a bounded number of items at a time."""
    kind = queries.schema[item].dataType.simpleString()
    terms = queries.select(F.col(item).alias("item"), F.col(text).alias("text")).mapInArrow(_query_terms, f"item {kind}, term long")
    block, size = {}, 0
    for row in terms.groupBy("item").agg(F.collect_set("term").alias("terms")).toLocalIterator():
        if block and size + len(row.terms) > block_terms:
            yield block
            block, size = {}, 0
        block[row["item"]] = np.array(row.terms, np.int64).view(np.uint64)
        size += len(row.terms)
    if block:
        yield block


def _lists(bounds: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row: the list of ``values``, cut at ``bounds``."""
    inner = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
    return pa.ListArray.from_arrays(pa.array([0, len(inner)], pa.int32()), inner)


def _row(values, kind: pa.DataType | None = None) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _postings(vocabulary):
    """A segment per batch: its documents, and those that hold each term with the number of times."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = byte_table(SEPARATORS), vocabulary.value
        for batch in batches:
            cells, sizes = [np.zeros(0, np.int64)], []
            for block in word_blocks(batch.column(1), table):
                at = np.searchsorted(known, block.hashes)
                at[at == len(known)] = 0
                hits = np.flatnonzero(known[at] == block.hashes)
                cells.append(at[hits] * batch.num_rows + block.first_row + block.rows[hits])
                sizes.append(np.diff(block.bounds))
            cells, times = np.unique(np.concatenate(cells), return_counts=True)
            terms, docs = np.divmod(cells, max(1, batch.num_rows))
            heads = np.flatnonzero(np.diff(terms, prepend=-1))
            bounds = np.r_[heads, len(terms)]
            lengths = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            columns = [
                _row(batch.column(0)),
                _row(lengths, pa.int64()),
                _row(terms[heads], pa.int32()),
                _lists(bounds, docs, pa.int32()),
                _lists(bounds, times, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "lengths", "terms", "docs", "times"])

    return index


def _cut(column: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and values of the lists in ``row``."""
    inner = column[row].values
    bounds = inner.offsets.to_numpy()
    return bounds - bounds[0], inner.flatten().to_numpy()


def _with_both(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the values that both sorted arrays hold."""
    if len(a) > len(b):
        return _with_both(b, a)[::-1]
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    same = np.flatnonzero(b[at] == a) if len(b) else np.zeros(0, np.int64)
    return same, at[same]


def _impacts(n_docs: int, n_terms: int, pairs):
    """Segments with impacts in place of counts, and a list and joint maximum per pair of terms."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined, weights = pairs.value
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch.column("lengths")[row].values.to_numpy()
                terms = batch.column("terms")[row].values.to_numpy()
                bounds, docs = _cut(batch.column("docs"), row)
                times = _cut(batch.column("times"), row)[1]
                length_part = 10 + 90 * lengths * n_docs // max(1, n_terms)
                impacts = 10**9 * times // (1000 * times + 8 * length_part[docs])
                place = np.full(len(weights), -1)
                place[terms] = np.arange(len(terms))
                held = np.flatnonzero((place[joined] >= 0).all(axis=1)) if len(joined) else np.zeros(0, np.int64)
                both, best, kept = [], [], []
                for pair in held:
                    first, second = (slice(bounds[place[t]], bounds[place[t] + 1]) for t in joined[pair])
                    a, b = _with_both(docs[first], docs[second])
                    if len(a):
                        joint = weights[joined[pair, 0]] * impacts[first][a] + weights[joined[pair, 1]] * impacts[second][b]
                        both.append(docs[first][a])
                        best.append(int(joint.max()))
                        kept.append(pair)
                ends = np.cumsum([0, *map(len, both)])
                columns = [
                    batch.column("ids").slice(row, 1),
                    _row(terms, pa.int32()),
                    _lists(bounds, docs, pa.int32()),
                    _lists(bounds, impacts, pa.int32()),
                    _row(kept, pa.int32()),
                    _row(best, pa.int64()),
                    _lists(ends, np.concatenate([np.zeros(0, np.int32), *both]), pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "terms", "docs", "impacts", "pairs", "pair_best", "pair_docs"])

    return weigh


class Segment:
    """Posting lists and pair lists of one segment."""

    def __init__(self, batch: pa.RecordBatch, row: int, vocabulary: int, pairs: int):
        self.ids = batch.column("ids")[row].values
        terms = batch.column("terms")[row].values.to_numpy()
        self.bounds, self.docs = _cut(batch.column("docs"), row)
        self.impacts = _cut(batch.column("impacts"), row)[1].astype(np.int64)
        self.place = np.full(vocabulary, -1)
        self.place[terms] = np.arange(len(terms))
        self.best = np.zeros(vocabulary, np.int64)
        if len(terms):
            self.best[terms] = np.maximum.reduceat(self.impacts, self.bounds[:-1])
        self.pair_place = np.full(pairs, -1)
        own = batch.column("pairs")[row].values.to_numpy()
        self.pair_place[own] = np.arange(len(own))
        self.pair_best = batch.column("pair_best")[row].values.to_numpy()
        self.pair_bounds, self.pair_docs = _cut(batch.column("pair_docs"), row)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = self.place[term]
        own = slice(self.bounds[at], self.bounds[at + 1]) if at >= 0 else slice(0)
        return self.docs[own], self.impacts[own]

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents scoring ``least`` (1 or more) or higher, and their scores."""
        # A unit is a pair of terms, or the last term of an odd number of them.
        alone = query.weights * self.best[query.terms]
        alone = np.append(alone, 0) if len(alone) % 2 else alone
        one = alone.reshape(-1, 2).max(axis=1)
        both, at = one.copy(), self.pair_place[query.pairs]
        paired = np.flatnonzero(at >= 0)
        both[paired] = np.maximum(one[paired], self.pair_best[at[paired]])
        order = np.argsort(both, kind="stable")
        # Skipped units can't reach ``least`` even with both terms, the next
        # ones only where a document has both.
        skipped = int(np.searchsorted(np.cumsum(both[order]), least))
        under = both[order[:skipped]].sum() + np.cumsum(one[order[skipped:]])
        halves = skipped + int(np.searchsorted(under, least))

        scores = np.zeros(len(self.ids), np.int64)
        chosen = np.zeros(len(self.ids), bool)
        for unit in order[halves:]:
            for i in range(2 * unit, min(2 * unit + 2, len(query.terms))):
                docs, impacts = self.postings(query.terms[i])
                scores[docs] += query.weights[i] * impacts
                chosen[docs] = True
        for unit in order[skipped:halves]:
            if unit < len(at) and at[unit] >= 0:
                chosen[self.pair_docs[self.pair_bounds[at[unit]] : self.pair_bounds[at[unit] + 1]]] = True
        docs = np.flatnonzero(chosen)
        left = np.cumsum(both[order[:halves]])
        for step in range(halves - 1, -1, -1):
            docs = docs[scores[docs] + left[step] >= least]
            if not len(docs):
                break
            unit = order[step]
            for i in range(2 * unit, min(2 * unit + 2, len(query.terms))):
                listed, impacts = self.postings(query.terms[i])
                a, b = _with_both(docs, listed)
                scores[docs[a]] += query.weights[i] * impacts[b]
        docs = docs[scores[docs] >= least]
        return docs, scores[docs]


def _highest(found: list[tuple[int, object]], k: int) -> list[tuple[int, object]]:
    return sorted(found, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[:k]


def _search(queries, vocabulary: int, pairs: int, k: int):
    """The ``k`` best documents of each query among a task's segments."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, least = queries.value
        least = list(least)
        best: list[list[tuple[int, object]]] = [[] for _ in asked]
        ids_type = None
        for batch in batches:
            ids_type = batch.schema.field("ids").type.value_type
            for row in range(batch.num_rows):
                segment = Segment(batch, row, vocabulary, pairs)
                for q, query in enumerate(asked):
                    docs, scores = segment.search(query, least[q])
                    if len(docs) > k:  # documents below the k-th of this segment can't rank
                        kept = scores >= np.partition(scores, -k)[-k]
                        docs, scores = docs[kept], scores[kept]
                    if len(docs):
                        best[q] = _highest([*best[q], *zip(scores.tolist(), segment.ids.take(pa.array(docs)).to_pylist(), strict=True)], k)
                        if len(best[q]) == k:
                            least[q] = max(least[q], best[q][-1][0])
        rows = [(q, id_, score) for q, hits in enumerate(best) for score, id_ in hits]
        if rows:
            q, ids, scores = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(ids, ids_type), pa.array(scores, pa.int64())], ["query", "id", "score"])

    return search


def _search_block(docs: DataFrame, block: dict[object, np.ndarray], k: int) -> DataFrame:
    """``query`` (place in the block), ``id``, ``score`` and ``rank`` of the best documents."""
    context = docs.sparkSession.sparkContext
    kind = docs.schema["id"].dataType.simpleString()
    vocabulary = np.unique(np.concatenate(list(block.values())))
    postings = docs.mapInArrow(_postings(context.broadcast(vocabulary)), f"ids array<{kind}>, lengths array<long>, terms array<int>, docs array<array<int>>, times array<array<long>>")
    postings = stored(postings, "postings")

    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    written = F.size(F.filter("lengths", lambda n: n > 0))
    n_docs, n_terms = postings.agg(F.coalesce(F.sum(written), F.lit(0)), F.coalesce(F.sum(size), F.lit(0))).first()
    listed = postings.select(F.explode(F.arrays_zip("terms", F.transform("docs", F.size).alias("n"))).alias("t"))
    weights = np.zeros(len(vocabulary), np.int64)
    for row in listed.groupBy("t.terms").agg(F.sum("t.n").alias("n")).collect():
        weights[row.terms] = floor(1000 * log((2 * n_docs + 2) / (2 * row.n + 1)))

    # A query's terms pair up from the commonest on, whose lists are longest.
    asked, joined = [], {}
    for item, hashes in block.items():
        terms = np.searchsorted(vocabulary, hashes)
        terms = terms[np.lexsort((terms, weights[terms]))]
        terms = terms[weights[terms] > 0]
        pairs = [joined.setdefault((a, b), len(joined)) for a, b in terms[: len(terms) // 2 * 2].reshape(-1, 2).tolist()]
        asked.append(Query(item, terms, weights[terms], np.array(pairs, np.int64)))
    joined = np.array(list(joined), np.int64).reshape(-1, 2)
    schema = f"ids array<{kind}>, terms array<int>, docs array<array<int>>, impacts array<array<int>>, pairs array<int>, pair_best array<long>, pair_docs array<array<int>>"
    index = stored(postings.mapInArrow(_impacts(n_docs, n_terms, context.broadcast((joined, weights))), schema), "index")

    def search(segments: DataFrame, least: list[int]) -> DataFrame:
        hits = segments.mapInArrow(_search(context.broadcast((asked, least)), len(vocabulary), len(joined), k), f"query int, id {kind}, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        return hits.withColumn("rank", rank).where(F.col("rank") <= k)

    # What ranks k-th among some documents is a lower bound for all of them.
    least = [1] * len(asked)
    first = index.sample(min(1.0, FIRST_SEGMENTS / max(1, index.count())), seed=1)
    for row in search(first, least).where(F.col("rank") == k).collect():
        least[row["query"]] = max(1, row.score)
    return search(index, least)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """The ``k`` highest-scoring documents of each item.

    Terms are runs of a-z, 0-9 and non-ASCII characters, with A-Z lower-cased.
    A term adds its weight, which falls with the number of documents holding
    it, times its impact, which rises with its occurrences and falls with the
    document's length. Returns the item's key, ``rank`` (from 1), the document's
    key and ``score``, above 0. Equal scores rank by key, null last. Items with
    the same key are one, with the terms of all; an item that is null, has no
    term or none that any document holds gets no rows. Repeated documents are
    ranked each; other columns are ignored.
    """
    item_kind, kind = queries.schema[item].dataType, docs.schema[key].dataType.simpleString()
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    out = spark.createDataFrame([], f"item {item_kind.simpleString()}, rank int, id {kind}, score long")
    for block in query_blocks(queries, item, item_text, block_terms):
        names = spark.createDataFrame(list(enumerate(block)), f"query int, item {item_kind.simpleString()}")
        out = out.unionByName(_search_block(rows, block, k).join(F.broadcast(names), "query").select("item", "rank", "id", "score"))
    return out.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
