"""Kafka topic audits: event ordering, offset gaps, ingest lag, message keys and schema drift."""
