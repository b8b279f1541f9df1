"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents handed to Python code at a time within one Arrow batch.
ROWS_PER_SLICE = 256

#: Lets Spark delete the shuffle files of a query when it ends, not when its plan is garbage collected.
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: A table of at most this many narrow rows may be broadcast; larger ones are shuffled.
BROADCAST_ROWS = 2_000_000

#: The folders that :func:`saved` made in this process, by the table that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that Python objects stay few."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SLICE):
            yield batch.slice(start, ROWS_PER_SLICE)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def saved(table: DataFrame, compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """Write a table to a new folder in the checkpoint folder and read it from there.

    Like ``checkpoint()`` this survives lost executors, but large tables are
    stored in columns and compressed. The files stay until the folder is cleared,
    while the shuffle files behind them are deleted at once.

    Parquet holds a hundred rows or more in memory, when written and when read. Tables with rows of
    many megabytes need ``rows_per_file``, as a file is the most that is held (0: no limit).
    """
    shared = table.sparkSession.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{shared}/table-{uuid.uuid4().hex}"
    conf = table.sparkSession.conf
    before = conf.get(_DROP_SHUFFLE_FILES, "false")
    conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(path, compression=compression)
    finally:
        conf.set(_DROP_SHUFFLE_FILES, before)
    stored = table.sparkSession.read.schema(table.schema).parquet(path)
    _FOLDERS[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the folder that :func:`saved` made for this table. Nothing may read the table afterwards."""
    spark, path = stored.sparkSession, _FOLDERS.pop(stored)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_or_shuffled(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow table for broadcast if it has at most ``rows`` rows.

    The table is counted, so pass one that is cheap to read again.
    """
    return F.broadcast(table) if table.count() <= rows else table
