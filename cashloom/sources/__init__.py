"""Reading and writing: table schemas, raw Parquet tables, stores and serving targets."""
