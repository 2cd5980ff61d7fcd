"""Raw tables read as streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.schemas import RAW_SCHEMAS

# Every batch pays for planning, listing files and committing its state, so a
# batch takes files by their size: an export of many small files needs few.
BATCH_BYTES = 1 << 30
# State grows with the orders seen, so it is kept on disk instead of in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """``source`` as a stream of a raw table's rows: a folder of part files, a pattern or one file.

    A batch takes ``files_per_batch`` files, or files of ``BATCH_BYTES`` together if that is None.
    """
    name, size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option(name, size)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        # Streams read folders: watch the file's folder for its name alone.
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def process_arrived(rows: DataFrame, append: Callable[[DataFrame, int], None], folder: str) -> None:
    """Give ``append`` the changed rows of every batch that has arrived, then stop; ``folder`` keeps the progress."""
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = rows.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", f"{folder.rstrip('/')}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
