"""Helpers shared by the corpus operators: the shared folder, written intermediate tables, words."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, which separates words, as the inside of a regular expression's character class.
SPACE = "\\x20\\x09-\\x0D"

#: Words after which a task's memory of what it found for each word starts afresh. It only saves work.
REMEMBERED = 200_000


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which the driver and all executors can read and write.

    Where it is unset, a local session gets a temporary folder; a cluster has to name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="corpus-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def lean_reads(spark: SparkSession) -> None:
    """Turn Parquet's vectored reads off for this session, unless its settings name them.

    They keep a buffer of a whole column chunk outside the heap for each thread, which comes to hundreds of MB
    an executor where a column holds texts.
    """
    key = "parquet.hadoop.vectored.io.enabled"
    if spark.conf.get(key, None) is None and spark.conf.get(f"spark.hadoop.{key}", None) is None:
        spark.conf.set(key, "false")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Later steps start from the files, so a lost executor never causes the work before them again.
    """
    lean_reads(df.sparkSession)
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_list(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda word: word != "")


_held: dict = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept in this Python process until another ``key`` is asked for.

    Spark's Python workers go on from one job to the next, so what an operator keeps between batches would
    otherwise add up over all operators of a session.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1024, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what a task makes of one stays small.

    A batch beyond ``size`` bytes is halved until it is smaller or a single row.
    """
    for batch in batches:
        parts = [batch.slice(start, rows) for start in range(0, batch.num_rows, rows)][::-1]
        while parts:
            part = parts.pop()
            if part.num_rows > 1 and part.nbytes > size:
                half = part.num_rows // 2
                parts += [part.slice(half), part.slice(0, half)]
            else:
                yield part
