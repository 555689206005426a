"""Month calendars, partitioned Parquet sinks and the datamart folder layout.

Tables are plain Parquet folders.  Monthly tables are partitioned by ``snapshot_date`` and written
with dynamic partition overwrite, so a job replaces exactly the months it was asked to write and a
rerun produces the same table.  A requested month that now has no rows is cleared explicitly,
because dynamic overwrite leaves partitions that receive no rows untouched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_spine(start: dt.date, end: dt.date) -> list[dt.date]:
    """First-of-month dates from ``start`` (floored to its month) to ``end``, both included.

    Empty when ``start`` is after ``end``.
    """
    cur = dt.date(start.year, start.month, 1)
    out: list[dt.date] = []
    while cur <= end:
        out.append(cur)
        cur = add_months(cur, 1)
    return out


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on first-of-month dates."""
    total = day.year * 12 + (day.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def month_spine_df(spark: SparkSession, start: dt.date, end: dt.date, name: str = "snapshot_date") -> DataFrame:
    """The same spine as a one-column DataFrame, built by Spark's ``sequence``."""
    if dt.date(start.year, start.month, 1) > end:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(
        F.explode(
            F.sequence(F.trunc(F.lit(start), "month"), F.lit(end), F.expr("interval 1 month"))
        ).alias(name)
    )


def in_months(col: str | Column, months: Sequence[dt.date]) -> Column:
    """Row predicate: the date column is exactly one of the given dates (pushed to the scan)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin([F.lit(m) for m in months])


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key)
    except Exception:
        return None
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the datamarts.

    ``spark.riskmart.warehouse.dir`` if set, else a ``riskmart`` folder under Spark's own
    ``spark.sql.warehouse.dir`` (shared storage on a cluster).
    """
    root = _conf(spark, "spark.riskmart.warehouse.dir")
    if root:
        return root
    return os.path.join(_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse", "riskmart")


def datamart_root(spark: SparkSession, source_dir: str) -> str:
    """One datamart folder per source folder, so marts of different feeds never mix."""
    tag = os.path.basename(os.path.normpath(source_dir)) or "feeds"
    place = source_dir.rstrip("/") if ":" in source_dir else os.path.abspath(source_dir)  # a URI names one place everywhere
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    return os.path.join(warehouse_root(spark), f"{tag}-{digest}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | Sequence[str] | None = None,
    months: Iterable[dt.date] | None = None,
) -> None:
    """Write a whole table, or replace only the given months of a month-partitioned table.

    Without ``partition_by`` the table is replaced.  With it, the partitions that receive rows are
    replaced (dynamic overwrite) and every requested month in ``months`` that receives no rows is
    written empty, so the result never keeps stale rows of a requested month.  Rows are brought
    together by partition first, so the number of files follows the data and not the number of tasks.
    """
    spark = df.sparkSession
    if partition_by is None:
        df.write.mode("overwrite").parquet(path)
        return
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    requested = list(months) if months is not None and isinstance(partition_by, str) else []
    df = df.hint("rebalance", *parts)
    observation = None
    if requested:
        # Rows per requested month, counted while writing (no second pass over the data).
        from pyspark.sql import Observation

        observation = Observation("months_written")
        df = df.observe(
            observation,
            *[F.count_if(F.col(partition_by) == F.lit(m)).alias(f"m{i}") for i, m in enumerate(requested)],
        )
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    if observation is not None:
        counts = observation.get
        empty = [m for i, m in enumerate(requested) if not counts.get(f"m{i}")]
        _clear_months(spark, path, partition_by, empty, df.schema)


def new_version(path: str, tag: str = "") -> str:
    """Folder for a new version of the table at ``path``; names sort by time."""
    return os.path.join(path, f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{tag}")


def latest_version(spark: SparkSession, path: str, tag: str | None = None) -> str | None:
    """The newest complete version of a table, or the newest one with ``tag``; None if there is none.

    A version counts once its ``_SUCCESS`` file is there. Readers keep the version that they opened,
    as no later write touches it.
    """
    named = (f for f in reversed(_version_folders(spark, path)) if tag is None or f.endswith(f"-{tag}"))
    return next((f for f in named if path_exists(spark, os.path.join(f, "_SUCCESS"))), None)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders within ``path`` by name; none if it doesn't exist."""
    p, fs = _hadoop_path(spark, path)
    names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return [os.path.join(path, name) for name in sorted(names)]


def _version_folders(spark: SparkSession, path: str) -> list[str]:
    return [f for f in folders(spark, path) if os.path.basename(f).startswith("v-")]


def versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of a table, the newest last."""
    return [f for f in _version_folders(spark, path) if path_exists(spark, os.path.join(f, "_SUCCESS"))]


def remove(spark: SparkSession, path: str) -> None:
    """Remove a table version that the caller wrote itself."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def state_of(spark: SparkSession, paths: Sequence[str]) -> str:
    """Short digest of the files' names, sizes and times, to tell whether inputs have changed."""
    seen = []
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        if fs.exists(p):
            files = fs.listFiles(p, True)  # partitions are folders within
            while files.hasNext():
                s = files.next()
                seen.append((str(s.getPath()), s.getLen(), s.getModificationTime()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest()[:12]


def _clear_months(spark: SparkSession, path: str, part: str, months: list[dt.date], schema) -> None:
    """Replace the given month partitions by one empty file each."""
    if not months:
        return
    data_cols = [f for f in schema.fields if f.name != part]
    empty = spark.createDataFrame([], schema=type(schema)(data_cols))
    for m in months:
        target = os.path.join(path, f"{part}={m.isoformat()}")
        empty.coalesce(1).write.mode("overwrite").parquet(target)


def read_month_table(spark: SparkSession, path: str, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Read a month-partitioned table, optionally only some months (partition pruning)."""
    df = spark.read.option("basePath", path).parquet(path)
    if months is not None:
        df = df.where(in_months("snapshot_date", months))
    return df


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file, e.g. a stage's completion record."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def local_frame(spark: SparkSession, rows: Sequence[tuple], schema) -> DataFrame:
    """A small DataFrame of literal rows, planned on the JVM side (no Python worker round trip).

    Meant for statistics, bin edges and parameter tables whose size is fixed by configuration.
    """
    from pyspark.sql import types as T

    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    fields = schema.fields
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]
    )
