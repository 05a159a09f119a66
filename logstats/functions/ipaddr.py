"""Column builders for client addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated decimal octets, nothing before or after.
_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_number(ip: Column | str) -> Column:
    """``a*16777216 + b*65536 + c*256 + d`` for a dotted IPv4 text with octets
    0-255; null for anything else (IPv6, octets over 255, blanks, a trailing
    carriage return, null)."""
    c = _col(ip)
    octets = [F.substring_index(F.substring_index(c, ".", i + 1), ".", -1).try_cast("bigint")
              for i in range(4)]
    shape_ok = c.rlike(_DOTTED_QUAD)
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(shape_ok, F.when(in_range, value))
