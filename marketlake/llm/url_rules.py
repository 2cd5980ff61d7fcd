"""Block and allow lists for URLs as a sort-merge range join.

The labels of a host are reversed, so a host and all its subdomains form one
interval of keys. URLs are range-partitioned by that key; each rule goes to
the partitions its interval meets; and one sweep over the sorted keys of a
partition keeps a stack of the nested rule hosts that are active.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import pinned, read_table

BLOCK, ALLOW = "block", "allow"


def with_address(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``.

    Both are empty for a null url or one without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": lowered, "path": F.substring(rest, F.length(host) + 1, F.length(rest))})


def host_key(host):
    """Labels reversed, each ended by a character that no host label holds."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = ALLOW) -> DataFrame:
    """The longest fitting rule of every url.

    ``rules`` has ``verdict`` and ``rule``, a host and a path such as
    ``example.com/de/``. A rule fits its host and all subdomains if the url's
    path starts with the rule's. The longest rule text wins; of equal ones
    the longer host, then the smaller verdict. Null and repeated rules count
    once or not at all. Returns the key, ``host``, ``path``, ``rule`` (null
    if none fits) and ``verdict`` (``default`` if none fits), one row per row
    of ``urls``.
    """
    kind = urls.schema[key].dataType.simpleString()
    address = with_address(urls.select(F.col(key).alias("id"), F.col(url).alias("url")), "url").drop("url")
    keyed = address.withColumn("key", host_key("host"))
    # The id splits the rows of one very common host over partitions.
    ranged = keyed.repartitionByRange("key", "id").withColumn("part", F.spark_partition_id())
    ranged = pinned(ranged)
    # One row per partition, however many urls there are.
    spans = sorted((r.low, r.high, r.part) for r in ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).collect())

    rule_host = F.substring_index("rule", "/", 1)
    listed = rules.select("rule", "verdict").where("rule is not null and verdict is not null").distinct()
    listed = listed.select("rule", "verdict", F.lower(rule_host).alias("host"), F.expr("substring(rule, instr(rule || '/', '/'))").alias("path")).withColumn("key", host_key("host"))
    sent = listed.mapInArrow(_parts_of_rules(spans), "part int, key string, host string, path string, rule string, verdict string")

    as_rows = sent.select("part", "key", F.lit(0).alias("order"), F.lit(None).cast(kind).alias("id"), "host", "path", "rule", "verdict")
    url_rows = ranged.select("part", "key", F.lit(1).alias("order"), "id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    swept = (
        as_rows.unionByName(url_rows)
        .repartition(max(1, len(spans)), "part")
        .sortWithinPartitions("part", "key", "order")
        .mapInArrow(_sweep, f"id {kind}, host string, path string, rule string, verdict string")
    )
    return swept.select(F.col("id").alias(key), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def _parts_of_rules(spans: Sequence[tuple[str, str, int]]):
    """Copies each rule to the url partitions that its interval of keys meets."""
    spans = [(low.encode(), high.encode(), part) for low, high, part in spans]
    lows, highs = [s[0] for s in spans], [s[1] for s in spans]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rule in batch.to_pylist():
                key = rule["key"].encode()
                first, last = bisect_left(highs, key), bisect_right(lows, key + b"\xff")
                rows += [rule | {"part": spans[i][2]} for i in range(first, last)]
            schema = pa.schema([("part", pa.int32()), *((c, pa.string()) for c in ("key", "host", "path", "rule", "verdict"))])
            yield pa.RecordBatch.from_pylist([{c: r[c] for c in schema.names} for r in rows], schema)

    return send


class _Frame:
    """The rules of one active host, found by the length and text of their paths."""

    def __init__(self, key: str):
        self.key = key
        self.rules: dict[str, tuple] = {}
        self.lengths: list[int] = []

    def add(self, path: str, host: str, rule: str, verdict: str) -> None:
        rank = (-len(rule), -len(host), verdict, rule)
        self.rules[path] = min(self.rules.get(path, rank), rank)
        self.lengths = sorted({*self.lengths, len(path)}, reverse=True)

    def best(self, path: str) -> tuple | None:
        return next((self.rules[path[:n]] for n in self.lengths if n <= len(path) and path[:n] in self.rules), None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_Frame] = []
    part = None
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("part", "key", "order", "host", "path", "rule", "verdict")}
        keep, rules, verdicts = [], [], []
        for i, (at, key, order, host, path, rule, verdict) in enumerate(zip(*columns.values(), strict=True)):
            if at != part:
                part, stack = at, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if order == 0:
                if not stack or stack[-1].key != key:
                    stack.append(_Frame(key))
                stack[-1].add(path, host, rule, verdict)
                continue
            found = min((r for frame in stack if (r := frame.best(path))), default=None)
            keep.append(i)
            rules.append(found and found[3])
            verdicts.append(found and found[2])
        rows = pa.array(keep, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(rows), batch.column("host").take(rows), batch.column("path").take(rows), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            ["id", "host", "path", "rule", "verdict"],
        )


DEFAULT_RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's url judged by the default block and allow rules."""
    rules = spark.createDataFrame(list(DEFAULT_RULES), "verdict string, rule string")
    return judge_urls(read_table(spark, sf_dir, "pages"), rules)
