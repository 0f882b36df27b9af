"""Readers and writers for Parquet inputs, tab-separated post files and output stores."""
