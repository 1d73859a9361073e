"""I/O for Parquet tables, XML statements, workbooks and shared scratch space."""
