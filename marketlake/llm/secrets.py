"""Credentials in texts: strings that may be one, judged by a random forest.

Any run of 16 or more letters, digits, ``+``, ``/``, ``_`` and ``-`` is a
finding, and so is any shorter value assigned to a name such as ``password``.
Most are harmless: long words, names of files, identifiers. A forest
trained on labelled findings removes them. Everything runs as DataFrame
functions and Spark ML, without Python on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import pinned, read_table

# Bound on the labelled findings of each class that a forest learns from.
TRAINING_ROWS = 10_000
THRESHOLD = 0.5

LONG = 16
# A name that holds a credential, up to the value assigned to it.
ASSIGNED = r"""(?i:passw(?:or)?d|pwd|passphrase|secret|token|api_?-?key|access_?-?key|private_?-?key|auth|credential)s?(?:[_0-9-][A-Za-z0-9_-]{0,20})?[\\"']{0,2}[:=]{1,2}[\\"']{0,2}"""
FINDING = rf"""[A-Za-z0-9+/_-]{{{LONG},}}|(?<={ASSIGNED})[^\s\\"'`,;&<>(){{}}\[\]:=]{{4,}}"""
# Words that announce a credential.
CREDENTIAL_WORDS = r"(?i)(passw(or)?d|pwd|passphrase|secret|token|api_?-?key|access_?-?key|private_?-?key|auth|bearer|credential)"
# Words that announce a harmless identifier.
HARMLESS_WORDS = r"(?i)(commit|sha1|sha256|md5|digest|checksum|uuid|revision|integrity|example|placeholder|dummy)"
# Prefixes that only issued keys carry.
ISSUED_KEYS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^sk_live_[A-Za-z0-9]{16,}$|^xox[baprs]-[A-Za-z0-9-]{16,}$|^AIza[A-Za-z0-9_-]{35}$"
# Common words and word endings of prose, for dictionary coverage.
DICTIONARY = r"(?i)(the|and|tion|ing|ment|that|for|with|this|from|have|not|are|was|his|her|they|one|all|there|would|their|what|out|about|which|when|make|can|like|time|just|him|know|take|people|into|year|your|good|some|could|them|see|other|than|then|now|look|only|come|over|think|also|back|after|use|two|how|our|work|first|well|way|even|new|want|because|any|these|give|day|most|keit|heit|ung|schaft|lich|eur|eau|oir|mente|dad|able|ness|less|ful|test|file|name|data|user|page|index|image)"

FEATURES = ("length", "digits", "capitals", "turns", "vowel_turns", "coverage", "in_path", "credential_near", "harmless_near")

# Made-up findings of both kinds, so that a forest can be trained on any table.
_EXAMPLES = """
    select * from values
      ('k3J9xQ27LmZp84TsVw1B', 'api_key =', '', '', 1),
      ('9f86d081884c7d659a2feaa0c55ad015', 'password=', '', '', 1),
      ('4ac1e0b29d7735f8c60be19a2df4708c5e6b3f91', 'token = "', '"', '', 1),
      ('77b0e3a95c1f24d86e0a93b7c5d2f1480ab6e9c3', 'secret:', '', '', 1),
      ('d41c8f00b204e9a0', 'pwd=', '', '', 1),
      ('sunny42', 'password=', '', '', 1),
      ('Tr0ub4dor', 'passwd: "', '"', '', 1),
      ('required', 'password:', '', '', 0),
      ('internationalization', 'about the', 'of words', '', 0),
      ('77b0e3a95c1f24d86e0a93b7c5d2f1480ab6e9c4', 'fixed in commit', '', '', 0),
      ('assets/images/header-logo-large', 'see the file', '', '/docs/', 0)
    as t(finding, before, after, path, label)
"""


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """Every finding of every whole text with its neighbouring words.

    Returns the key, ``word`` (the index of its white-space-delimited word),
    ``part`` (its index among the findings of that word), ``finding``,
    ``before``, ``after`` and ``path``.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), r"\s+")
    source = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")

    def assigned_before(i: Column) -> Column:
        """Whether the words before the i-th end in an assignment, as ``password =``."""
        last = F.get("words", i - 1)
        return F.coalesce(last.rlike("[:=][\"']?$") & F.concat_ws("", F.get("words", i - 2), last).rlike(ASSIGNED + "$"), F.lit(False))

    # Few words can hold a finding, so only their positions go on.
    rows = docs.select(F.col(key).alias("id"), source.alias("path"), words.alias("words"))
    positions = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (F.length(F.get("words", i)) >= LONG) | F.get("words", i).rlike(ASSIGNED) | assigned_before(i),
    )
    at = rows.select("id", "path", "words", F.explode(positions).alias("word"))
    word = F.col("word")
    near = at.select(
        "id",
        "path",
        "word",
        F.concat_ws(" ", F.get("words", word - 2), F.get("words", word - 1)).alias("earlier"),
        F.get("words", word + 1).alias("later"),
        # The name stands in for the words before, so that the value is found behind it.
        F.concat(F.when(assigned_before(word), "secret=").otherwise(""), F.get("words", word)).alias("own"),
    )
    found = near.withColumns({"all": F.regexp_extract_all("own", F.lit(FINDING), F.lit(0)), "between": F.split("own", FINDING, -1)})
    each = found.select("*", F.posexplode("all").alias("part", "finding"))
    part, between = F.col("part"), F.get("between", F.col("part"))
    return each.select(
        F.col("id").alias(key),
        "word",
        "part",
        "finding",
        F.when(part == 0, F.concat_ws(" ", "earlier", between)).otherwise(F.concat(F.get("all", part - 1), between)).alias("before"),
        F.concat_ws(" ", F.get("between", part + 1), F.when(part == F.size("all") - 1, F.col("later"))).alias("after"),
        "path",
    )


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` with the columns of ``FEATURES``."""
    finding, size = F.col("finding"), F.length("finding")
    around = F.concat_ws(" ", "before", "after")

    def share(pattern: str) -> Column:
        return F.regexp_count(finding, F.lit(pattern)) / size

    return findings.withColumns(
        {
            "length": size.cast("double"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "turns": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
            "vowel_turns": share("(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"),
            "coverage": 1 - F.length(F.regexp_replace(finding, DICTIONARY, "")) / size,
            "in_path": (finding.contains("/") | F.col("path").rlike(r"(?i)test|example|sample|fixture|docs")).cast("double"),
            "credential_near": F.col("before").rlike(CREDENTIAL_WORDS).cast("double"),
            "harmless_near": around.rlike(HARMLESS_WORDS).cast("double"),
        }
    )


def clear_label() -> Column:
    """1 for findings that are surely credentials, 0 for surely harmless ones, else null."""
    digits = F.regexp_count("finding", F.lit("[0-9]"))
    issued = F.col("finding").rlike(ISSUED_KEYS)
    announced = F.col("before").rlike(CREDENTIAL_WORDS) & (digits >= F.when(F.length("finding") < LONG, 1).otherwise(3))
    harmless = ((digits == 0) & ~issued) | (F.concat_ws(" ", "before", "after").rlike(HARMLESS_WORDS) & ~issued)
    return F.when(issued | (announced & ~harmless), 1).when(harmless, 0)


def train_forest(labelled: DataFrame) -> PipelineModel:
    """A forest from labelled findings (``finding``, ``before``, ``after``, ``path``, ``label``).

    Learns from at most ``TRAINING_ROWS`` of each label, chosen by hash and
    held in one ordered partition, so that the same findings give the same
    forest.
    """
    columns = ["finding", "before", "after", "path", "label"]
    known = labelled.where("label is not null").select(*columns).distinct()
    order = F.xxhash64(*columns)
    kept = [known.where(F.col("label") == label).orderBy(order, *columns).limit(TRAINING_ROWS) for label in (0, 1)]
    rows = kept[0].unionByName(kept[1]).unionByName(labelled.sparkSession.sql(_EXAMPLES))
    rows = with_features(rows.coalesce(1).sortWithinPartitions(*columns))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=6, seed=11)
    return PipelineModel([assembled, forest.fit(assembled.transform(rows))])


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """Every finding with the forest's ``score`` and ``is_secret``.

    Learns from ``labelled``, or from the clear cases among the findings.
    Returns the key, ``word``, ``part``, ``finding``, ``score`` (0 to 1) and
    ``is_secret``. Null and empty texts have no findings; repeated rows are
    scanned each.
    """
    findings = pinned(find_candidates(docs, key, text, path))
    forest = train_forest(findings.withColumn("label", clear_label()) if labelled is None else labelled)
    scored = forest.transform(with_features(findings)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(key, "word", "part", "finding", "score", (F.col("score") >= THRESHOLD).alias("is_secret"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every string of the documents that may be a credential, judged as a credential or harmless."""
    return scan_secrets(read_table(spark, sf_dir, "documents"))
