"""Packing tokenized documents into fixed-length training sequences.

Pieces are dealt at random into shards of bounded expected size, and each
shard is packed on its own; a shard leaves at most about one sequence partly
filled, so the loss does not grow with the corpus. Within a shard, large
pieces are rounded up to a few sizes by linear grouping, configurations of
those sizes are chosen to fill sequences, actual pieces take the places, and
small pieces then go to the fullest sequence that still has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, tokenizer_file
from marketlake.llm.tokens import worker_tokenizer

SHARD_DOCUMENTS = 50_000
SIZE_GROUPS = 512
SMALL_SHARE = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids, then ``end_id``, in pieces of at most ``capacity``.

    Returns the key, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian 32-bit). Only the first piece of a
    longer document may be shorter than ``capacity``. A null or empty text is
    ``end_id`` alone. Repeated rows give repeated pieces; other columns are
    ignored.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_tokenizer(tokenizer).encode_array
        for batch in batches:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                data = encode(value).astype("<u4").tobytes() + end if value else end
                total, start, piece = len(data) // 4, 0, 0
                while start < total:
                    length = min(total, (total - start) % capacity or capacity)
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(length)
                    ids.append(data[4 * start : 4 * (start + length)])
                    start, piece = start + length, piece + 1
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
    return found.withColumnRenamed("id", key)


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, in few sequences of ``capacity``."""
    sequence = np.full(len(lengths), -1, np.int64)
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] > capacity // SMALL_SHARE]
    small = order[len(large) :]
    count = 0
    if len(large):
        # Linear grouping: groups of equal cardinality, rounded up to their largest.
        groups = np.array_split(large, min(SIZE_GROUPS, len(large)))
        sizes = np.array([lengths[g[0]] for g in groups])
        taken = np.zeros(len(groups), np.int64)
        left = np.array([len(g) for g in groups])
        while left.any():
            uses = _configuration(sizes, left, capacity)
            times = int((left[uses > 0] // uses[uses > 0]).min())
            for g in np.flatnonzero(uses):
                n = int(uses[g]) * times
                sequence[groups[g][taken[g] : taken[g] + n]] = count + np.arange(n) % times
                taken[g] += n
                left[g] -= n
            count += times
    room = capacity - np.bincount(sequence[large], lengths[large], minlength=count).astype(np.int64)
    sequence[small] = _best_fit(lengths[small], room, capacity)

    # Offsets: running length within each sequence.
    by = np.argsort(sequence, kind="stable")
    ends = np.cumsum(lengths[by])
    first = np.r_[True, np.diff(sequence[by]) != 0] if len(by) else np.zeros(0, bool)
    base = (ends - lengths[by])[first]
    offset = np.empty(len(lengths), np.int64)
    offset[by] = ends - lengths[by] - base[np.cumsum(first) - 1]
    return sequence, offset


def _configuration(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size to put together: the largest size that is
    left, then the choice that fills the rest of a sequence best."""
    uses = np.zeros(len(sizes), np.int64)
    head = int(np.flatnonzero(left)[0])
    uses[head] = 1
    room = capacity - int(sizes[head])
    # reach[r] is the size added last to reach a fill of exactly r, or -1.
    reach = np.full(room + 1, -1, np.int64)
    filled = np.zeros(room + 1, bool)
    filled[0] = True
    for g in range(head, len(sizes)):
        size = int(sizes[g])
        for _ in range(min(int(left[g] - uses[g]), room // size)):
            new = np.flatnonzero(filled[: room + 1 - size] & ~filled[size:]) + size
            if not len(new):
                break
            filled[new], reach[new] = True, g
        if filled[room]:
            break
    at = int(np.flatnonzero(filled)[-1])
    while at:
        g = int(reach[at])
        uses[g] += 1
        at -= int(sizes[g])
    return uses


def _best_fit(lengths: np.ndarray, room: np.ndarray, capacity: int) -> np.ndarray:
    """Put each length where it leaves the least room, opening sequences as needed."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    for s, r in enumerate(room.tolist()):
        free[r].append(s)
    open_rooms = sum(1 << r for r in range(1, capacity + 1) if free[r])
    out, count = [], len(room)
    for length in lengths.tolist():
        fits = open_rooms >> length
        if fits:
            r = length + (fits & -fits).bit_length() - 1
            s = free[r].pop()
            if not free[r]:
                open_rooms ^= 1 << r
        else:
            r, s, count = capacity, count, count + 1
        out.append(s)
        free[r - length].append(s)
        if r > length:
            open_rooms |= 1 << (r - length)
    return np.array(out, np.int64)


def pack_pieces(pieces: DataFrame, documents: int, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` has the key, ``piece`` and ``length``, none above ``capacity``.
    ``documents`` sets the number of shards. Offsets in a sequence are gapless
    from 0. The same pieces always get the same places.
    """
    shards = max(1, -(-documents // SHARD_DOCUMENTS))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values([key, "piece", "length"], kind="stable", ignore_index=True)
        sequence, offset = fill_sequences(shard["length"].to_numpy(), capacity)
        return shard.assign(sequence_id=shard["shard"].astype("int64") * (1 << 40) + sequence, offset=offset).drop(columns="shard")

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(key, "piece"), F.lit(shards)).cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("shard").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place and checksum of every piece of every document.

    Returns the key, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Ids themselves are not shuffled;
    ``training_sequences`` assembles them. An empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer, capacity, key=key, text=text)
    measured = pieces.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(measured, docs.count(), capacity, key)


def training_sequences(pieces: DataFrame, places: DataFrame, key: str = "doc_id") -> DataFrame:
    """The packed ids: ``sequence_id`` and ``ids``, from pieces and their places."""
    placed = pieces.select(key, "piece", "ids").join(places.select(key, "piece", "sequence_id", "offset"), [key, "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
