"""Readers and writers: Parquet tables, raw line logs, text, sequence files,
the catalog and JDBC."""
