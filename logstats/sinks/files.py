"""File writers for the pipeline's outputs.

All writers take the target path from the caller. The fact table is Parquet
partitioned by ``day`` (one folder ``day=yyyyMMdd`` per day), which lets the
daily reports read one folder instead of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "day"


def write_text_lines(
    df: DataFrame, columns: Sequence[str], path: str, separator: str = "\t", mode: str = "errorifexists"
) -> None:
    """Write ``columns`` joined by ``separator`` as plain text lines, no header
    or quoting. A null field is written as an empty field so later fields keep
    their position."""
    line = F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
    partition_col: str = DAY,
    cluster: bool = False,
) -> None:
    """Write ``df`` as Parquet with one folder per ``partition_col`` value.

    The default mode fails if ``path`` exists. Without ``cluster`` no shuffle
    happens: each task writes its own rows into the folders they belong to.
    ``cluster=True`` first redistributes rows by the partition value with
    Spark's rebalance hint, so each folder gets a few large files instead of
    one small file per task; adaptive execution splits a day that outgrows one
    task.
    """
    if cluster:
        df = df.hint("rebalance", partition_col)
    writer = df.write.mode(mode).partitionBy(partition_col)
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_gzip_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Day-partitioned Parquet with every data page compressed by gzip."""
    write_partitioned_parquet(df, path, mode=mode, compression="gzip")


def write_one_file_per_day(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_col: str = DAY
) -> None:
    """Day-partitioned Parquet with exactly one data file in each day folder.

    Rows are shuffled so that each day lands in one task, which then writes
    that day's single file. A day's whole volume passes through that one
    task, so use this for compacting modest days; for large days prefer
    :func:`write_partitioned_parquet` with ``cluster=True``.
    """
    (
        df.repartition(partition_col)
        .write.mode(mode)
        .option("maxRecordsPerFile", 0)
        .partitionBy(partition_col)
        .parquet(path)
    )


def overwrite_partitioned_parquet(
    df: DataFrame, path: str, compression: str | None = None, partition_col: str = DAY
) -> None:
    """Replace everything under ``path`` with ``df``, partitioned by day.

    The whole target is replaced, including days ``df`` does not hold.
    ``df`` must not read from ``path`` itself.
    """
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
    )
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def replace_partitions(
    df: DataFrame, path: str, compression: str | None = None, partition_col: str = DAY
) -> None:
    """Upsert by partition: replace exactly the days present in ``df`` and
    leave every other day of ``path`` as it was.

    Uses dynamic partition overwrite, so an empty ``df`` changes nothing and a
    rerun with the same ``df`` leaves the same contents. ``df`` must not read
    from ``path`` itself.
    """
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
    )
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; null fields are left out of their object."""
    df.write.mode(mode).option("ignoreNullFields", True).json(path)
