"""Column builders for splitting delimited text and reading strict integers.

Every builder returns a ``Column`` so that parsing stays inside Spark's
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field is an optional sign followed by ASCII digits, nothing else:
# no blanks, no decimal point. ``\z`` (not ``$``) so that a trailing line
# terminator such as a carriage return does not slip through.
STRICT_INTEGER_REGEX = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_all(text: Column | str, delimiter: str) -> Column:
    """Split on every occurrence of a literal delimiter, keeping empty fields.

    ``'a||'`` split on ``'|'`` gives ``['a', '', '']``.
    """
    return F.split(_col(text), re.escape(delimiter), -1)


def split_dropping_trailing_empty(text: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter; empty fields at the end do not count.

    ``'a\\tb\\t\\t'`` split on tab gives ``['a', 'b']``, while empty fields in
    the middle are kept. An empty text gives one empty field.
    """
    escaped = re.escape(delimiter)
    trimmed = F.regexp_replace(_col(text), f"(?:{escaped})+\\z", "")
    return F.split(trimmed, escaped, -1)


def field(fields: Column, position: int) -> Column:
    """The field at a 0-based position, or null when the array is shorter."""
    return F.get(fields, position)


def strip_double_quotes(text: Column | str) -> Column:
    """Remove every double quote, not only an enclosing pair."""
    return F.replace(_col(text), F.lit('"'), F.lit(""))


def parse_long(text: Column | str) -> Column:
    """A strict 64-bit integer: optional sign then ASCII digits, else null.

    Blanks, fractions and values outside the 64-bit range give null;
    ``'+5'`` gives 5 and ``'007'`` gives 7.
    """
    c = _col(text)
    return F.when(c.rlike(STRICT_INTEGER_REGEX), c.try_cast("bigint"))


def parse_int(text: Column | str) -> Column:
    """As :func:`parse_long`, within the 32-bit range."""
    c = _col(text)
    return F.when(c.rlike(STRICT_INTEGER_REGEX), c.try_cast("int"))
