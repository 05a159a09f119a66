"""Top-k per group and overall, ranked with distinct ranks.

``row_number() <= k`` over a window is recognised by Spark, which inserts a
``WindowGroupLimit`` on both sides of the shuffle: each task keeps only ``k``
rows per group before anything moves, so a group with millions of rows ships
``k`` rows per task, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of every group by ``order``, ranked 1..n in ``rank_col``.

    ``order`` must be a total order within a group for the ranks to be
    reproducible; ties beyond it are broken arbitrarily but ranks stay distinct.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall by ``order``, ranked 1..n in ``rank_col``.

    The limit runs first (``TakeOrderedAndProject``: each task keeps its own
    top ``n``), so the window that numbers them sees ``n`` rows at most.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
