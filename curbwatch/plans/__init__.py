"""Batch jobs over the archives and stored topics, grouped by domain.

Each job has a DataFrame transformation and a `(spark, data_dir)` entry point that runs it on a data directory.
Jobs that write tables also accept an `output` path, which defaults to scratch storage.
"""
