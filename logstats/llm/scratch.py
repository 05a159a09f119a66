"""Intermediate tables in the shared checkpoint folder.

Cutting a long plan with a written table lets a job go on after it loses
executors, because the table lies in storage that all of them share.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logstats.sinks.fs import remove_tree

#: What holds while a table is written. Spark deletes a query's shuffle files when it ends, not when the JVM next
#: collects garbage; a job of many steps otherwise holds the shuffles of all of them on disk. And rows go to Python in
#: batches of a few megabytes: whole texts are long, and both sides hold several batches for every task.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; without one, a folder in the warehouse."""
    context = spark.sparkContext
    found = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    return found or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Gives the session the settings ``wanted`` and then those that it had before."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Scratch:
    """Tables written by one operator; those not kept are removed on leaving the ``with`` block.

    Kept tables back the lazily read result. They stay in the checkpoint folder,
    which may be emptied when no job runs.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self._made = spark, []
        self._root = f"{shared_folder(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for path in self._made:
            remove_tree(self.spark, path)
        self._made = []

    def table(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """``df``, written once and read back."""
        path = f"{self._root}/{uuid.uuid4().hex}"
        if not keep:
            self._made.append(path)
        with _settings(self.spark, _WHILE_WRITING):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


#: Rows of a two-column key table that fit into every executor's memory several times over.
BROADCAST_ROWS = 2_000_000


def counted_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has ``limit`` rows at most, else as it is.

    Where ``df`` gathers the rows of another table in lists, that table is ``counted`` in its place.
    Joins give the same rows either way; beyond the limit both sides are shuffled.
    """
    counted = df if counted is None else counted
    return df.hint("broadcast") if counted.limit(limit + 1).count() <= limit else df
