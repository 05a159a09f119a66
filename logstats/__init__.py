"""logstats: access-log analytics on Spark.

Raw web server logs become a clean, day-partitioned access fact table (with
malformed lines set aside and every visitor's city looked up by address
range), and the fact table feeds daily content rankings by visits, by city and
by traffic that can be republished for any day. The package also holds the
table work around that pipeline: reading text, delimited, JSON, CSV, Parquet,
catalog and JDBC sources, writing partitioned outputs, and the streaming form
of the ingest.
"""

__version__ = "0.1.0"
