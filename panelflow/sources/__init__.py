"""Reading the report feed (CSV or Parquet, with failover) and writing result tables."""
