"""Reading tables and pinning intermediate results."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession


# Texts reach Python workers in batches of at most this size, so that a
# worker's memory does not depend on the lengths of the texts.
BATCH_BYTES = 8 << 20


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, a file or a folder of part files."""
    _bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which driver and executors share.

    It is the one named in ``spark.checkpoint.dir``; only a session without
    one, as in a local trial, gets a temporary folder.
    """
    _bound_batches(spark)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="marketlake-checkpoints-"))
    return context.getCheckpointDir()


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, safe from lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared one, and read back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_Held = TypeVar("_Held")
_held: dict[Hashable, object] = {}


def worker_value(key: Hashable, build: Callable[[], _Held]) -> _Held:
    """What ``build`` makes, kept by a Python worker for its later tasks.

    Workers outlive a job, so only the last value is kept.
    """
    if key not in _held:
        free_worker()
        _held[key] = build()
    return _held[key]


def free_worker() -> None:
    """Let go of what an earlier job left in this Python worker."""
    _held.clear()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
