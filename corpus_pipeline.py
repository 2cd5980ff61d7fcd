"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bittable import without_rows
from marketlake.llm.common import pinned, read_table, stored, tokenizer_file
from marketlake.llm.decontamination import find_contamination
from marketlake.llm.language_id import UNKNOWN, held_out, identify_languages
from marketlake.llm.line_templates import drop_recurring_lines
from marketlake.llm.packing import pack_documents
from marketlake.llm.similar_texts import group_similar


# In learned languages phrases have 2 to 7 letters, in others and in encoded data about 1.
MIN_PHRASE_LETTERS = 1.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled ones teach.

    A missing ``lang`` is filled with the prediction; others keep their label.
    Null and empty texts go, repeated texts are all judged alike.
    """
    found = pinned(identify_languages(docs, ~held_out()))
    rejected = (F.col("lang_pred") == UNKNOWN) | (F.col("phrase_letters") < MIN_PHRASE_LETTERS)
    kept = without_rows(docs, "doc_id", found.where(rejected).select("doc_id"))
    filled = kept.where("lang IS NULL").drop("lang").join(found.select("doc_id", F.col("lang_pred").alias("lang")), "doc_id")
    return kept.where("lang IS NOT NULL").unionByName(filled)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents.

    Every document stays, one of boilerplate alone with an empty text.
    """
    texts = drop_recurring_lines(docs).select("doc_id", "text", F.char_length("text").cast("long").alias("n_chars"))
    return docs.drop("text", "n_chars").join(texts, "doc_id").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts without a word are never duplicates.
    """
    groups = group_similar(docs, width=5, percent=80)
    return without_rows(docs, "doc_id", pinned(groups.where("component_id != doc_id").select("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; an empty benchmark drops none."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return without_rows(docs, "doc_id", pinned(found.where(F.size("spans") > 0).select("doc_id")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens, an end mark included, in sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over a folder's documents, each stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
