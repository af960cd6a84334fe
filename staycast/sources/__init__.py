"""Data I/O: table schemas, Parquet and CSV files, versioned output tables and scratch storage."""
