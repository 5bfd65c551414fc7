"""Storage backends: Parquet directories, SQL databases and scratch space."""
