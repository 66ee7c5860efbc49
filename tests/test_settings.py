import pytest

from curbwatch.settings import Settings


def test_defaults():
    settings = Settings.from_env({})
    assert settings.kafka_brokers == "localhost:9092"
    assert (settings.topic_geolocation, settings.topic_lifecycle) == (
        "topic.geolocation",
        "topic.lifecycle",
    )
    assert settings.topic_alert == "topic.alert"
    assert settings.risk_threshold == 0.10
    assert settings.starting_offsets == "latest"
    assert settings.trigger_interval == "10 seconds"
    assert settings.jdbc_url.startswith("jdbc:postgresql://localhost:5432/")


@pytest.mark.parametrize(
    "variable",
    [
        "KAFKA_BROKERS",
        "TOPIC_GEOLOCATION",
        "TOPIC_LIFECYCLE",
        "TOPIC_ALERT",
        "STARTING_OFFSETS",
        "TRIGGER_INTERVAL",
        "JDBC_URL",
        "JDBC_USER",
        "JDBC_PASSWORD",
        "CHECKPOINT_DIR",
        "APP_NAME",
        "SPARK_MASTER",
    ],
)
def test_env_var_overrides_default(variable):
    assert Settings.from_env({variable: "other"}) == Settings(
        **{variable.lower(): "other"}
    )


def test_parses_numbers_booleans_and_json_options():
    env = {
        "RISK_THRESHOLD": "0.05",
        "EXACTLY_ONCE": "True",
        "KAFKA_OPTIONS": '{"maxOffsetsPerTrigger": 500}',
    }
    expected = Settings(
        risk_threshold=0.05,
        exactly_once=True,
        kafka_options={"maxOffsetsPerTrigger": "500"},
    )
    assert Settings.from_env(env) == expected


@pytest.mark.parametrize(
    ("variable", "value"),
    [
        ("RISK_THRESHOLD", "high"),
        ("RISK_THRESHOLD", "nan"),
        ("EXACTLY_ONCE", "2"),
        ("JDBC_OPTIONS", "[]"),
        ("PARTITION_LAG_MINUTES", "-1"),
    ],
)
def test_invalid_value_error_includes_env_var_name(variable, value):
    with pytest.raises(ValueError, match=variable):
        Settings.from_env({variable: value})


def test_string_representation_excludes_credentials():
    # Dummy password for this test.
    secret = "not-a-real-password"
    settings = Settings(
        jdbc_password=secret,
        jdbc_url=f"jdbc:x?password={secret}",
        kafka_options={"jaas": secret},
    )
    assert secret not in str(settings)
