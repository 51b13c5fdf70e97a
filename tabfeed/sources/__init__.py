"""Readers and writers: delimited and Parquet tables, message topics and spool folders."""
