"""Computing a projection's columns exactly once.

Spark's optimizer substitutes a projected column's expression wherever the
column is used later: a filter pushed below the projection, or a projection
folded into the next one, repeats the expression. For cheap expressions that
is free; for a parse that splits a line and reads a date, repeating it in
every later reference multiplies the per-row cost (and can push the generated
code past the size limit where Spark falls back to interpreting it).

Passing the columns through a one-row ``inline(array(struct(...)))`` keeps
them as computed values: predicates on them are not pushed through the
generator, and projections on either side are not merged. The step stays in
whole-stage code generation and moves no data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, pass_through: Sequence[str] = ()) -> DataFrame:
    """``df`` with the same columns, each computed once for all later uses.

    ``pass_through`` names plain input columns (no computation) that go beside
    the generator rather than into it, so a later step that does not use them
    still drops them before they are copied.
    """
    computed = [c for c in df.columns if c not in pass_through]
    out = df.select(*pass_through, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))
    return out.select(*df.columns)
