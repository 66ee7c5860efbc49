"""Settings for the streaming application."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from curbwatch.operators.alerts import DEFAULT_THRESHOLD


@dataclass(frozen=True)
class Settings:
    """Application settings. Each field can be set by the uppercase environment variable of the same name.

    Fields that may contain credentials are excluded from the repr, so it is safe to log.
    """

    # Default topic names, trigger interval and starting offsets that producers, consumers and operators expect.
    kafka_brokers: str = "localhost:9092"
    topic_geolocation: str = "topic.geolocation"
    topic_lifecycle: str = "topic.lifecycle"
    topic_payment: str = "topic.payment"
    topic_alert: str = "topic.alert"
    topic_zone_alert: str = "topic.zone_alert"
    topic_course_alert: str = "topic.course_alert"
    starting_offsets: str = "latest"
    trigger_interval: str = "10 seconds"
    risk_threshold: float = DEFAULT_THRESHOLD
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Additional connector options as a JSON object, such as `maxOffsetsPerTrigger` or `kafka.sasl.jaas.config`."""

    jdbc_url: str = field(default="jdbc:postgresql://localhost:5432/rides", repr=False)
    """URL of the archive database. If empty, archives are written as Parquet tables in `output_dir`."""
    jdbc_user: str = "postgres"
    jdbc_password: str = field(default="", repr=False)
    jdbc_driver: str = "org.postgresql.Driver"
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Additional JDBC options as a JSON object, such as `batchsize` or `numPartitions`."""
    exactly_once: bool = False
    """Whether archives also store partition and offset, which makes database writes idempotent on retry."""

    checkpoint_dir: str = ""
    """Streaming checkpoint location. Defaults to a subdirectory of `spark.checkpoint.dir`."""
    output_dir: str = ""
    """Parquet output location. Defaults to a subdirectory of `spark.checkpoint.dir`."""
    data_dir: str = ""
    """Data directory to read stored topics from instead of Kafka. If set, alerts are written under `output_dir`."""
    zones_path: str = ""
    """Path to the Parquet table of danger zones. Defaults to the table in `data_dir`."""
    fare_model_path: str = ""
    """Path to the saved fare model used by the job that checks quotes."""
    partition_lag_minutes: float = 15.0
    """Maximum read lag between topic partitions before a window can miss rows from the slower one."""

    app_name: str = "curbwatch"
    spark_master: str = ""
    """Spark master URL. If empty, it comes from spark-submit, or is `local[*]` without spark-submit."""

    def __post_init__(self):
        if math.isnan(self.risk_threshold):
            raise ValueError("RISK_THRESHOLD must be a number")
        if not 0 < self.partition_lag_minutes < math.inf:
            raise ValueError("PARTITION_LAG_MINUTES must be a positive number")

    @classmethod
    def from_env(cls, env: Mapping[str, str] = os.environ) -> Settings:
        parsers = {
            "str": str,
            "float": float,
            "bool": _parse_bool,
            "Mapping[str, str]": _parse_options,
        }
        values = {}
        for setting in fields(cls):
            env_var = setting.name.upper()
            if env_var in env:
                try:
                    values[setting.name] = parsers[setting.type](env[env_var])
                except ValueError as error:
                    raise ValueError(f"Cannot read {env_var}: {error}") from error
        return cls(**values)


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("expected true or false")
    return text.lower() == "true"


def _parse_options(text: str) -> dict[str, str]:
    options = json.loads(text)
    if not isinstance(options, dict):
        raise ValueError("expected a JSON object")
    return {
        key: value if isinstance(value, str) else json.dumps(value)
        for key, value in options.items()
    }
