"""Column builders: the per-row logic of the pipeline as Spark expressions."""

from logstats.functions.fields import (
    field,
    parse_int,
    parse_long,
    split_all,
    split_dropping_trailing_empty,
    strip_double_quotes,
)
from logstats.functions.ipaddr import ipv4_to_number
from logstats.functions.logtime import (
    DEFAULT_ZONE,
    day_key,
    hour_of_time,
    log_time_instant,
    log_time_to_epoch_millis,
    normalize_log_time,
)
from logstats.functions.urls import DEFAULT_SITE_PREFIX, content_path, url_content_id

__all__ = [
    "DEFAULT_SITE_PREFIX",
    "DEFAULT_ZONE",
    "content_path",
    "day_key",
    "field",
    "hour_of_time",
    "ipv4_to_number",
    "log_time_instant",
    "log_time_to_epoch_millis",
    "normalize_log_time",
    "parse_int",
    "parse_long",
    "split_all",
    "split_dropping_trailing_empty",
    "strip_double_quotes",
    "url_content_id",
]
