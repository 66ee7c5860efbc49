"""Training, persistence and scoring for the additive models shared by the supervised jobs.

An example has the columns `is_training` and `label`, and three kinds of features:

- numeric columns;
- `traits`, an array of low-cardinality `name=value` strings, such as the hour of day;
- categories: string columns of unbounded cardinality, such as the city.

Numeric features and traits get linear model coefficients. Each category value gets an offset, which is learned by a
grouped aggregate, saved as a table next to the coefficients and joined at scoring time, so cardinality is unlimited.
Offsets of rare values are shrunk towards 0 and unseen values get 0, so every row can be scored.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.storage import Folder, materialize, scratch_path, write_table

_LOG = logging.getLogger(__name__)

# Default training cutoff: models train on events before this time and score events at or after it.
DEFAULT_TRAIN_UNTIL = datetime(2025, 3, 1, tzinfo=UTC)

_TYPICAL_LOG_ERROR = 0.25
_MAX_PASSES = 25
_WEIGHTS, _OFFSETS = "weights", "offsets"
_OFFSET_SCHEMA = "_value string, _shift double"


@dataclass(frozen=True)
class ModelSpec:
    """A model's fit function, features and fallback prediction."""

    fit: Callable[[DataFrame, Mapping[str, float], str], Transformer]
    numbers: Sequence[str]
    untrained: float
    """Fallback prediction used when there is no training data."""
    categories: Mapping[str, float] = field(default_factory=dict)
    """Smoothing per category: the example count at which an offset is halved; 0 if it sets the label's scale."""


def traits(*columns: str) -> Column:
    """Build the `traits` array, with one `name=value` entry per column. Null is encoded as its own level."""
    return F.array(
        *(F.expr(f"concat_ws('=', '{name}', string({name}))") for name in columns)
    )


def bucketize(column: str, *boundaries: float) -> Column:
    """Return the bucket index: the number of ascending boundaries the value exceeds, or null for null input."""
    return F.expr(" + ".join(f"int({column} > {boundary})" for boundary in boundaries))


def fit_robust_regression(
    examples: DataFrame, categories: Mapping[str, float], offsets_path: str
) -> Transformer:
    """Fit least squares on a log-scale label, weighted by `weight`, then refit with extreme outliers downweighted.

    Offsets are median residuals. Those that set the label's scale are estimated before the first fit, and all
    offsets are estimated between the two fits.
    """
    estimator = GeneralizedLinearRegression(
        family="gaussian", regParam=1e-3, weightCol="weight", offsetCol="offset"
    )
    offset_tables: dict[str, DataFrame] = {}

    def fit_offsets(name: str, df: DataFrame, path: str | None = None) -> None:
        with_other_offsets = _with_offsets(
            df,
            {other: table for other, table in offset_tables.items() if other != name},
        )
        offset = F.expr(
            f"percentile_approx(label - curve - offset, 0.5) * count(*) / (count(*) + {categories[name]})"
        )
        offset_tables[name] = _write_offset_table(
            with_other_offsets, name, offset, path
        )

    for name in [name for name, smoothing in categories.items() if not smoothing]:
        fit_offsets(
            name,
            examples.withColumn(
                "curve", examples.agg(F.percentile_approx("label", 0.5)).scalar()
            ),
        )
    initial_df = _with_offsets(examples, offset_tables)
    fitted_df = (
        estimator.fit(initial_df)
        .transform(initial_df)
        .selectExpr(*examples.columns, "prediction - offset AS curve")
    )
    for name in categories:
        fit_offsets(name, fitted_df, f"{offsets_path}/{name}")
    robust_weight = F.expr(
        f"weight / (1 + pow((label - curve - offset) / {_TYPICAL_LOG_ERROR}, 2))"
    )
    return estimator.fit(
        _with_offsets(fitted_df, offset_tables).withColumn("weight", robust_weight)
    )


def fit_probability(
    examples: DataFrame, categories: Mapping[str, float], offsets_path: str
) -> Transformer:
    """Fit logistic regression by iteratively reweighted least squares, which needs only a few passes over the data."""
    offset_tables = {}
    for name, smoothing in categories.items():
        base_rate = examples.agg((F.sum("label") + 0.5) / (F.count("*") + 1)).first()[0]
        smoothed_rate = (F.sum("label") + smoothing * base_rate) / (
            F.count("*") + smoothing
        )
        offset = F.log(smoothed_rate / (1 - smoothed_rate)) - math.log(
            base_rate / (1 - base_rate)
        )
        offset_tables[name] = _write_offset_table(
            examples, name, offset, f"{offsets_path}/{name}"
        )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=0.1,
        maxIter=_MAX_PASSES,
        tol=1e-2,
        offsetCol="offset",
    )
    model = estimator.fit(_with_offsets(examples, offset_tables))
    if model.summary.numIterations >= _MAX_PASSES:
        _LOG.warning(
            "The logistic regression has not converged after %d passes", _MAX_PASSES
        )
    return model


def _write_offset_table(
    examples: DataFrame, category: str, offset: Column, path: str | None
) -> DataFrame:
    return write_table(
        examples.groupBy(F.col(category).alias("_value")).agg(offset.alias("_shift")),
        path,
    )


def _with_offsets(
    examples: DataFrame, offset_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `offset`, the sum of the per-category offsets. Spark broadcasts a stored table only if it is small."""
    examples = examples.withColumn("offset", F.lit(0.0))
    for name, table in offset_tables.items():
        joined = examples.join(table, F.col(name).eqNullSafe(F.col("_value")), "left")
        examples = joined.withColumn(
            "offset", F.expr("offset + coalesce(_shift, 0)")
        ).drop(*table.columns)
    return examples


def train(examples: DataFrame, spec: ModelSpec, model_path: str | None) -> str:
    """Fit a model on the labelled training examples, save it and return its path.

    The examples are read several times. `model_path` must not already contain a model.
    """
    train_df = examples.filter("is_training AND label IS NOT NULL")
    model_path = model_path or scratch_path(examples.sparkSession, "model")
    if train_df.isEmpty():
        _LOG.warning(
            "There are no training examples, so the model will always predict %s",
            spec.untrained,
        )
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({spec.untrained!r}) AS prediction FROM __THIS__"
            )
        ]
    else:
        vectorizer = CountVectorizer(inputCol="traits", outputCol="trait_vector")
        assembler = VectorAssembler(
            inputCols=["trait_vector", *spec.numbers], outputCol="features"
        )
        feature_pipeline = Pipeline(stages=[vectorizer, assembler]).fit(train_df)
        linear_model = spec.fit(
            feature_pipeline.transform(train_df),
            spec.categories,
            f"{model_path}/{_OFFSETS}",
        )
        stages = [*feature_pipeline.stages, linear_model]
    PipelineModel(stages).save(f"{model_path}/{_WEIGHTS}")
    return model_path


def train_and_score(
    examples: DataFrame, spec: ModelSpec, model_path: str | None
) -> DataFrame:
    """Train a model, then return the held-out examples with a `prediction` from the saved model."""
    examples = materialize(examples, "examples")
    return score(examples.filter("NOT is_training"), train(examples, spec, model_path))


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's `prediction` to a batch or streaming DataFrame."""
    spark = examples.sparkSession
    offsets_path = f"{model_path}/{_OFFSETS}"
    categories = Folder(spark, offsets_path).children()
    input_df = _with_offsets(
        examples,
        {
            name: spark.read.schema(_OFFSET_SCHEMA).parquet(f"{offsets_path}/{name}")
            for name in categories
        },
    )
    return (
        PipelineModel.load(f"{model_path}/{_WEIGHTS}")
        .transform(input_df)
        .drop("trait_vector", "features", "offset")
    )
