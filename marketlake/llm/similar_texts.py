"""Near-duplicate texts by a grouped prefix join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. Equal sets are one record. Records with the same prefix (their
rarest shingles) and size form one group, and only shingles that groups
share are followed further. Members are then verified on their whole sets,
in two steps that lose no link between groups of links:

1. Records that share their commonest prefix shingle meet in blocks. A block
   grows components, comparing each record only until it is linked.
2. Where a prefix shingle still joins different components, the pairs of
   members that did not meet in a block are verified one by one.

A large group of near copies thus takes about one comparison per record and
link instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bittable import may_be_listed
from marketlake.llm.common import free_worker, pinned, read_table
from marketlake.llm.components import connected_components
from marketlake.llm.words import WHITE_SPACE, byte_table, mix, window_hashes, word_blocks

SKETCH_PARTS = 256
# Records per block and rows per cell of compared pairs; more are split up.
BLOCK_RECORDS = 2000
HUB_RECORDS = 40
COMMON_SHINGLES = 1 << 17
_COUNTED = 1 << 21


def _shingles(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, and the row and hash of every distinct shingle in row and hash order."""
    table = byte_table(WHITE_SPACE)
    for block in word_blocks(texts, table):
        hashes, rows, sizes = window_hashes(block.hashes, width), block.rows, np.diff(block.bounds)
        whole = np.flatnonzero(rows[: len(hashes)] == rows[width - 1 :][: len(hashes)])
        parts, owners = [hashes[whole]], [rows[whole]]
        for short in range(1, width):  # the whole sequence of a shorter text is its shingle
            own = np.flatnonzero(sizes == short)
            parts.append(window_hashes(block.hashes, short)[block.bounds[own]])
            owners.append(own)
        hashes, rows = np.concatenate(parts), np.concatenate(owners)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        yield block.first_row, len(sizes), rows[new], hashes[new]


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Hashes of shingles that many texts share, the commonest last.

    Every task counts all its texts and reports its commonest shingles. The
    result only decides which shingles a prefix takes first, so that it
    takes rare ones; it never changes which texts link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, filled = np.empty(_COUNTED, np.uint64), 0

        def merged():
            """Known shingles with what was waiting, and those new ones that came up again."""
            fresh = waiting[:filled]
            fresh.sort()
            heads = np.flatnonzero(np.r_[True, fresh[1:] != fresh[:-1]][:filled])
            found, times = fresh[heads], np.diff(np.r_[heads, filled])
            at = np.searchsorted(found, values)
            known = at < len(found)
            known[known] = found[at[known]] == values[known]
            counts[known] += times[at[known]]
            times[at[known]] = 0
            new = times > 2
            order = np.argsort(all_values := np.concatenate([values, found[new]]))
            return all_values[order], np.concatenate([counts, times[new]])[order]

        for batch in batches:
            for _, _, _, hashes in _shingles(batch.column(0), width):
                for start in range(0, len(hashes), _COUNTED):
                    part = hashes[start : start + _COUNTED]
                    if filled + len(part) > _COUNTED:
                        values, counts = merged()
                        filled = 0
                    waiting[filled : filled + len(part)] = part
                    filled += len(part)
        values, counts = merged()
        top = np.argsort(-counts, kind="stable")[: COMMON_SHINGLES // 4]
        yield pa.RecordBatch.from_arrays([pa.array(values[top].view(np.int64)), pa.array(counts[top])], ["shingle", "n"])

    counted = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).collect()
    return np.array([row.shingle for row in reversed(rows)], np.int64).view(np.uint64)


def _signatures(common, width: int, percent: int):
    """Size, digest, prefix and sketch of every text's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_hash = np.argsort(common.value)
        known = np.append(common.value[by_hash], np.uint64(2**64 - 1))
        for batch in batches:
            for first, count, rows, hashes in _shingles(batch.column(1), width):
                sizes = np.bincount(rows, minlength=count)
                ends = np.cumsum(sizes)
                digests = [np.zeros(len(hashes) + 1, np.uint64) for _ in range(2)]
                np.cumsum(hashes, out=digests[0][1:])
                np.cumsum(mix(hashes ^ np.uint64(0x5555555555555555)), out=digests[1][1:])

                at = np.searchsorted(known, hashes)
                rank = np.where(known[at] == hashes, np.append(by_hash, 0)[at] + 1, 0)
                rank[hashes == known[-1]] = 0
                ordered = hashes[np.lexsort((rank, rows))]
                taken = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                bounds = np.r_[0, np.cumsum(taken)]
                within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], taken)
                prefix = ordered[np.repeat(ends - sizes, taken) + within]

                parts = np.bincount(rows * SKETCH_PARTS + (hashes >> np.uint64(40)).astype(np.int64) % SKETCH_PARTS, minlength=count * SKETCH_PARTS)
                sketches = parts.astype(np.uint8).reshape(count, SKETCH_PARTS)
                columns = [batch.column(0).slice(first, count), pa.array(sizes)]
                columns += [pa.array((d[ends] - d[ends - sizes]).view(np.int64)) for d in digests]
                columns += [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(prefix.view(np.int64))), pa.array([s.tobytes() for s in sketches], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "d1", "d2", "prefix", "sketch"])

    return sign


def _sketches(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, SKETCH_PARTS)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A lower bound on the shingles in which sets differ.

    A sketch counts a set's shingles in each of SKETCH_PARTS parts, modulo
    256; sets differ by at least the difference of their counts.
    """
    return np.minimum(a - b, b - a).sum(axis=-1, dtype=np.int64)


def _may_link(a, b, a_size, b_size, percent: int) -> np.ndarray:
    """False where sizes or sketches rule out the similarity."""
    close = (100 + percent) * _apart(a, b) <= (100 - percent) * (a_size + b_size)
    return close & (100 * np.minimum(a_size, b_size) >= percent * np.maximum(a_size, b_size))


def _linked(shared: np.ndarray, a_size, b_size, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a_size + b_size - shared)


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``run``, in tables that never cut a run."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        run = batch.column("run").to_numpy()
        cut = int(np.searchsorted(run, run[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _in_runs(rows: DataFrame) -> DataFrame:
    return rows.repartition("run").sortWithinPartitions("run", "id")


def _neighbours(run: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions within a run, by growing distance."""
    for apart in range(1, len(run)):
        at = np.flatnonzero(run[:-apart] == run[apart:])
        if not len(at):
            return
        yield at, at + apart


def _with_partner(percent: int):
    """Records of a run whose sketch allows a link with another of the run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_runs(batches):
            run, sizes, sketches = table["run"].to_numpy(), table["n"].to_numpy(), _sketches(table["sketch"].to_pylist())
            found = np.zeros(len(run), bool)
            for a, b in _neighbours(run):
                open_ = ~(found[a] & found[b])
                a, b = a[open_], b[open_]
                near = _may_link(sketches[a], sketches[b], sizes[a], sizes[b], percent)
                found[a[near]] = found[b[near]] = True
            yield from table.filter(pa.array(found)).combine_chunks().to_batches()

    return find


def _grow_components(width: int, percent: int):
    """Links every record of a run to the smallest record of its component."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_runs(batches):
            ids, run, sketches = table["id"].to_numpy(), table["run"].to_numpy(), _sketches(table["sketch"].to_pylist())
            found = list(_shingles(table["text"].combine_chunks(), width))
            hashes = np.concatenate([f[3] for f in found])
            sizes = np.concatenate([np.bincount(f[2], minlength=f[1]) for f in found])
            sets = np.split(hashes, np.cumsum(sizes)[:-1])
            component = np.arange(len(ids))
            for waiting in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(run)) + 1):
                _link_run(waiting, component, sets, sizes, sketches, percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[component])], ["a", "b"])

    return grow


def _link_run(waiting, component, sets, sizes, sketches, percent: int) -> None:
    """Grow components among the records ``waiting``; a linked record is not compared again."""
    while len(waiting):
        root, waiting = waiting[0], waiting[1:]
        queue = [root]
        while queue and len(waiting):
            at = queue.pop()
            close = waiting[_may_link(sketches[waiting], sketches[at], sizes[waiting], sizes[at], percent)]
            shared = np.array([len(np.intersect1d(sets[at], sets[i], assume_unique=True)) for i in close], np.int64)
            near = close[_linked(shared, sizes[close], sizes[at], percent)]
            component[near] = root
            queue.extend(near)
            waiting = np.setdiff1d(waiting, near, assume_unique=True)


def _open_pairs(percent: int):
    """Pairs of a run that may link, lie in different components and never met in a block."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_runs(batches):
            ids, run, sizes, part, crossing, component, block = (table[c].to_numpy() for c in ("id", "run", "n", "part", "crossing", "component", "block"))
            sketches = _sketches(table["sketch"].to_pylist())
            for a, b in _neighbours(run):
                apart = (component[a] != component[b]) & (block[a] != block[b]) & ~(crossing[a] & (part[a] == part[b]))
                a, b = a[apart], b[apart]
                near = _may_link(sketches[a], sketches[b], sizes[a], sizes[b], percent)
                a, b = a[near], b[near]
                if len(a):
                    differing = _apart(sketches[a], sketches[b])
                    ends = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[b], ids[a], *ends, differing)], ["a", "b", "low", "high", "differing"])

    return pair


def _verify(width: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for row in range(batch.num_rows):
                (_, _, _, a), (_, _, _, b) = (next(_shingles(batch.column(c).slice(row, 1), width)) for c in (2, 3))
                keep.append(bool(_linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of texts linked by shingle similarity.

    Words are runs without ASCII white space, with A-Z lower-cased. A text's
    set holds its distinct shingles of ``width`` words, or its whole sequence
    if shorter. Texts link when 100 * intersection >= ``percent`` * union.
    Returns the key (an integer, unique), ``n_shingles`` and
    ``component_id``, the smallest key reachable by links. A null text or one
    without words has no shingles and links with nothing.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(texts, width))
    signed = texts.mapInArrow(_signatures(common, width, percent), "id long, n long, d1 long, d2 long, prefix array<long>, sketch binary")
    signed = pinned(signed.withColumn("group", F.xxhash64("n", "prefix")))

    # Equal sets are one record, named by its smallest id.
    digest = ["n", "d1", "d2"]
    copies = signed.where("n > 0").groupBy(*digest).agg(F.min("id").alias("record"), F.first("group").alias("group"))
    members = pinned(signed.select("id", *digest).join(copies, digest, "left").select("id", "n", F.coalesce("record", "id").alias("record"), "group"))
    records = members.where("id = record and n > 0").select("id", "n", "group")

    # Groups of equal prefix and size; shingles that only one record has, or
    # two of incompatible size, lead nowhere.
    groups = records.groupBy("group").agg(F.count("*").alias("members"), F.min("id").alias("id"))
    postings = signed.select("id", "n", "prefix").join(groups, "id").select("group", "members", "n", F.explode("prefix").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.sum("members").alias("records"), F.min("n").alias("low"), F.max("n").alias("high"))
    shared = shared.where((F.col("records") > 1) & ((F.col("records") > 2) | (100 * F.col("low") >= percent * F.col("high"))))
    postings = pinned(postings.join(shared, "shingle").select("shingle", "group", "records"))

    # Step 1: meet at the commonest shingle of the prefix.
    meeting = postings.groupBy("group").agg(F.max(F.struct("records", "shingle")).alias("at")).select("group", F.col("at.shingle").alias("meeting"), F.col("at.records").alias("records"))
    salts = F.ceil(F.col("records") / BLOCK_RECORDS)
    # A few records go to every block of a split meeting, so that its parts connect.
    hub = F.pmod(F.xxhash64("id", F.lit(1)), F.col("records")) < HUB_RECORDS
    placed = records.join(meeting, "group")
    sketches = signed.select("id", "sketch").where(may_be_listed("id", placed.select("id")))
    placed = placed.join(sketches, "id").withColumns({"salt": F.pmod(F.xxhash64("id"), salts), "salts": F.when(hub, salts).otherwise(0)})
    placed = pinned(placed.select("id", "n", "sketch", "group", "meeting", "salt", "salts", F.xxhash64("meeting", "salt").alias("block")))
    salt = F.explode(F.when(F.col("salts") > 1, F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).otherwise(F.array("salt")))
    blocks = placed.select("id", "n", "sketch", "meeting", salt.alias("in")).select(F.xxhash64("meeting", "in").alias("run"), "id", "n", "sketch")
    blocks = pinned(_in_runs(blocks).mapInArrow(_with_partner(percent), blocks.schema))
    grown = _in_runs(blocks.join(texts.where(may_be_listed("id", blocks.select("id"))), "id"))
    links = pinned(grown.mapInArrow(_grow_components(width, percent), "a long, b long"))
    first = connected_components(links).withColumnRenamed("node", "id")

    # Step 2: shingles that still join records of different blocks and components.
    placed = pinned(placed.drop("salt", "salts", "meeting").join(first, "id", "left").withColumn("component", F.coalesce("component", "id")))
    ends = [f(c).alias(f"{name}_{c}") for c in ("component", "block") for name, f in (("low", F.min), ("high", F.max))]
    ends_again = [f(f"{name}_{c}").alias(f"{name}_{c}") for c in ("component", "block") for name, f in (("low", F.min), ("high", F.max))]
    spans = postings.join(placed.groupBy("group").agg(*ends), "group").groupBy("shingle").agg(*ends_again)
    open_shingles = spans.where("low_component != high_component and low_block != high_block").select("shingle")
    parts = F.ceil(F.col("records") / BLOCK_RECORDS)
    cells = (
        postings.join(open_shingles, "shingle")
        .join(placed, "group")
        .withColumns({"part": F.pmod(F.xxhash64("id"), parts), "other": F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))})
        .select(F.xxhash64("shingle", F.least("part", "other"), F.greatest("part", "other")).alias("run"), "id", "n", "sketch", "component", "block", "part", (F.col("part") != F.col("other")).alias("crossing"))
    )
    pairs = pinned(_in_runs(cells).mapInArrow(_open_pairs(percent), "a long, b long, low long, high long, differing long").distinct())

    def linked(pairs: DataFrame) -> DataFrame:
        live = texts.where(may_be_listed("id", pairs.select(F.explode(F.array("a", "b")))))
        sides = pairs.select("a", "b").join(live.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a").join(live.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
        return pinned(sides.select("a", "b", "a_text", "b_text").mapInArrow(_verify(width, percent), "a long, b long"))

    # The closest pair of two components usually links them; other pairs follow only if not.
    closest = pinned(pairs.groupBy("low", "high").agg(F.min(F.struct("differing", "a", "b")).alias("pair")).select("low", "high", "pair.a", "pair.b"))
    sure = linked(closest)
    failed = closest.join(sure, ["a", "b"], "left_anti")
    rest = pairs.join(failed.select("low", "high"), ["low", "high"], "left_semi").join(failed.select("a", "b"), ["a", "b"], "left_anti")
    verified = sure.unionByName(linked(pinned(rest.select("a", "b"))))

    final = connected_components(links.unionByName(verified))
    return members.drop("group").join(final.withColumnRenamed("node", "record"), "record", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "record").alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by 3-word shingles at a similarity of 0.9 or more."""
    return group_similar(read_table(spark, sf_dir, "documents"), width=3, percent=90)
