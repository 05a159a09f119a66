"""Column builders that read the content type and id from a visited URL.

The path after the first occurrence of the site prefix names the content:
``<type>/<id>[/...]``. Pages without an id, such as the site root or
``video/``, give type ``''`` and id 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstats.functions.fields import parse_long

# Site prefix of the course site whose logs this library reads.
DEFAULT_SITE_PREFIX = "http://www.course.example/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_path(url: Column | str, site_prefix: str = DEFAULT_SITE_PREFIX) -> Column:
    """Text after the first site prefix with trailing slashes removed; null when
    the prefix does not occur."""
    u = _col(url)
    pos = F.instr(u, site_prefix)
    tail = F.substr(u, pos + F.lit(len(site_prefix)))
    return F.when(pos > 0, F.regexp_replace(tail, "/+\\z", ""))


def has_site_prefix(url: Column | str, site_prefix: str = DEFAULT_SITE_PREFIX) -> Column:
    return F.instr(_col(url), site_prefix) > 0


def content_type_and_id(path: Column) -> tuple[Column, Column, Column]:
    """``(cms_type, cms_id, id_ok)`` from a content path.

    Under two segments: ``('', 0)``. Otherwise segment 1 as written and
    segment 2 read as a strict 64-bit integer; ``id_ok`` is false when that
    segment is not one. Segments are found with ``substring_index`` rather than
    an array split, which keeps the expression allocation-free.
    """
    two_or_more = F.instr(path, "/") > 0
    first = F.substring_index(path, "/", 1)
    second = F.substring_index(F.substring_index(path, "/", 2), "/", -1)
    parsed = parse_long(second)
    cms_type = F.when(two_or_more, first).otherwise(F.lit(""))
    cms_id = F.when(two_or_more, parsed).otherwise(F.lit(0).cast("bigint"))
    id_ok = ~two_or_more | parsed.isNotNull()
    return cms_type, cms_id, id_ok


def url_content_id(url: Column | str, site_prefix: str = DEFAULT_SITE_PREFIX) -> Column:
    """Struct ``(cms_type, cms_id)``; both null when the URL is off site or its
    id is invalid."""
    path = content_path(url, site_prefix)
    cms_type, cms_id, id_ok = content_type_and_id(path)
    ok = path.isNotNull() & id_ok
    return F.struct(
        F.when(ok, cms_type).alias("cms_type"), F.when(ok, cms_id).alias("cms_id")
    )
