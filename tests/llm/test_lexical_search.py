"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import lexical_search
from marketlake.llm.lexical_search import rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, item string, score int"


def terms(text):
    return re.findall(TERM, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs.items()}
    total = sum(sum(c.values()) for c in counts.values())
    n_docs = sum(bool(c) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = {}
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, total)
            parts = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]]
            if sum(parts) > 0:
                scores.append((-sum(parts), i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            out[item, rank] = (i, -score)
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("a", "é", "i1", "O")]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([2, 20, 80]))) for _ in range(600)]
    docs += docs[:15] + [docs[3]] * 30 + [None, "", " .,- \n", "word " * 20000 + docs[0]]
    return dict(enumerate(docs))


@pytest.fixture(scope="module")
def items(texts):
    rng = random.Random(9)
    words = [w for t in texts.values() for w in (t or "").split()[:90]]
    found = {i: " ".join(rng.choices(words, k=rng.choice([1, 2, 7, 25]))) for i in range(40)}
    return found | {50: None, 51: "!?", 52: "nowhere", 53: texts[3]}


@pytest.mark.parametrize("rows_per_segment, block_terms", [(10000, 1 << 18), (40, 60)])
def test_ranks_match_scoring_every_document(spark, texts, items, rows_per_segment, block_terms, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_SEGMENTS", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_segment)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = rank_documents(docs, queries, k=10, block_terms=block_terms).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = brute_force(texts, items, 10)
    assert len(found) == len(expected)
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found} == expected


def test_pair_bounds_skip_documents_that_term_bounds_keep():
    """No document has both terms at their best, so one threshold rules out all without both."""
    import pyarrow as pa

    docs = [[0, 1, 2], [2, 3]]
    impacts = [[900, 800, 100], [50, 900]]
    batch = pa.RecordBatch.from_pydict(
        {"ids": [[10, 11, 12, 13]], "terms": [[0, 1]], "docs": [docs], "impacts": [impacts], "pairs": [[0]], "pair_best": [[150]], "pair_docs": [[[2]]]}
    )
    segment = lexical_search.Segment(batch, 0, 2, 1)
    query = lexical_search.Query("q", np.array([0, 1]), np.array([1, 1]), np.array([0]))
    read = []
    segment.postings = lambda term, postings=segment.postings: read.append(term) or postings(term)
    assert [a.tolist() for a in segment.search(query, 850)] == [[0, 3], [900, 900]]
    read.clear()
    assert segment.search(query, 901)[0].tolist() == [] and read == []


def test_empty_tables(spark, items):
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = spark.createDataFrame([], SCHEMA)
    assert rank_documents(docs, queries).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA), queries.where("item_id < 0")).count() == 0
