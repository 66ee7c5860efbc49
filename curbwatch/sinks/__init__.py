"""Streaming sinks for topics, relational tables and Parquet tables."""
