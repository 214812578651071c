"""Readers for Parquet tables, raw file directories, Kafka topics and replayed archives."""
