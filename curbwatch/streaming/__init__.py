"""Structured Streaming jobs.

Each job is an `add_...(app)` function that registers its streams on a `StreamApp` and returns its sink. The
same definition runs live on Kafka or over stored topics via `replay`. The entry points that take
`(spark, data_dir)` do the latter.
"""
