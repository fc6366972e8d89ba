"""Readers and writers: Parquet tables, CSV exports, JSON message payloads and
topics (Kafka, or a checkpointed folder standing in for one)."""
