"""Writers: text lines, partitioned Parquet (compressed, compacted, overwritten,
day-replacing), JSON Lines and JDBC."""
