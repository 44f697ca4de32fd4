"""Table storage: append-only Parquet directories on shared storage."""
