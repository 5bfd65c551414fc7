"""Data sources: a folder of Parquet tables, the message log and labelled CSV files."""
