import pytest

from curbwatch.session import session_options


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Reduce shuffle partitions, since the operators run many stages and the test inputs are tiny."""
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
