"""Schemas, landed-table readers and the lake's Parquet sinks."""
