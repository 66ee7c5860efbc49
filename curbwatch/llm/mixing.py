"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

Among all sampling rates that meet each source's target word count, those with the lowest KL divergence from sampling
every document once are `min(max_repeats, exp(tilt * size))`, with one exponential tilt per source (Hainmueller,
"Entropy Balancing for Causal Effects", 2012). The tilts minimize the convex dual. Its gradient is each source's word
count minus its target, and its Hessian is diagonal because sources are disjoint, so one grouped aggregation computes a
Newton step for all sources. Neither documents nor sources are collected to the driver.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.llm.tables import (
    WHITESPACE_CHARS,
    repartition_if_small,
    deduplicate_by_key,
    serialize_non_text_columns,
    materialize,
)
from curbwatch.operators.ordered import order_groups, position
from curbwatch.operators.skew import join_group_stats
from curbwatch.storage import RollingTable

_LOG = logging.getLogger(__name__)

_ROW_KEY = ["id_hash", "content_hash"]
_MAX_NEWTON_STEPS = 100
# Approximate rates are sufficient because the rounding step uses the exact target.
_RELATIVE_TOLERANCE = 1e-4
# Limits each priority bin to about 0.1% of a source.
_BINS_PER_UNIT = 256


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """Compute how many times to sample each document so that every source meets its target word count.

    `weights` are assigned round-robin to the sources, sorted by code point with nulls last. The sources share a total
    of `budget` times the corpus word count. Each target is capped at `max_repeats` times the source's word count, and
    the excess is redistributed to the other sources by weight. A source's sampled word count is within half a document
    of its target, and results are deterministic regardless of partitioning.

    For each input row, returns `doc_id`, `size` (word count), `source_size`, `target`, `taken` (sampled word count),
    `source`, the tilted sampling `rate` and `copies` (the rate rounded up or down). Null text is treated as empty, and
    a text without words uses no budget and is sampled once. A null source is treated as a regular source. Duplicate
    rows count as separate documents, null ids are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    plan = _build_plan(docs, weights, budget, max_repeats)
    sampled_words = F.expr("size * copies AS taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """Repeat each row by its copy count from `plan_mix`, preserving the input columns.

    A row's copy count depends on the row itself and two per-source values: the tilt and the priority cutoff for
    rounding up. Rows are therefore replicated map-side. Small sources are shuffled only if there are too many sources
    to broadcast. If the cutoff splits rows with the same id, source and text, one representative row supplies the
    extra copies.
    """
    sources = materialize(
        _get_priority_cutoffs(_build_plan(docs, weights, budget, max_repeats)),
        "mix-turns",
    )
    rows = docs.select(F.struct("*").alias("row"), _source_key(), *_row_key())
    with_sizes = join_group_stats(
        rows, sources, ["source_key"], "source_docs"
    ).withColumn("size", _words("row.text"))
    is_rounded_up = F.expr(
        "spare > 0 AND (turn < last.turn OR turn = last.turn AND last.raised = last.twins)"
    )
    copies = F.col("whole") + F.when(is_rounded_up, 1).otherwise(0)
    mixed = _with_sampling_priorities(with_sizes, max_repeats).select(
        "row", copies.alias("copies")
    )

    split_ties = sources.filter("last.raised < last.twins").selectExpr(
        "last.turn.*", "last.raised AS copies"
    )
    if not split_ties.isEmpty():
        representatives = deduplicate_by_key(
            rows.join(split_ties, _ROW_KEY), _ROW_KEY, serialize_non_text_columns("row")
        )
        mixed = mixed.union(representatives.select("row", "copies"))
    return mixed.select(
        "row", F.explode(F.expr("array_repeat(true, int(copies))"))
    ).select("row.*")


def _words(text_col: str) -> Column:
    return F.regexp_count(
        F.coalesce(text_col, F.lit("")), F.lit(f"[^{WHITESPACE_CHARS}]+")
    ).cast("long")


def _row_key() -> list[Column]:
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(_source_key(), "text").alias("content_hash"),
    ]


def _source_key() -> Column:
    """Return a non-null string key for `source` that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def _build_plan(
    docs: DataFrame, weights: Sequence[float], budget: float, max_repeats: int
) -> DataFrame:
    if not weights or min(weights) <= 0 or budget <= 0 or max_repeats < 1:
        raise ValueError("Weights, budget and repeats must be positive")
    doc_sizes = repartition_if_small(
        docs.select("doc_id", "source", "text")
    ).withColumn("size", _words("text"))
    doc_sizes = materialize(
        doc_sizes.select("doc_id", "source", _source_key(), *_row_key(), "size"),
        "mix-sizes",
    )
    # Documents with the same source and size share a rate, so the solver only needs their counts.
    histogram = materialize(
        doc_sizes.groupBy("source_key", "size").agg(F.count("*").alias("docs")),
        "mix-histogram",
    )
    sources = histogram.groupBy("source_key").agg(
        F.sum("docs").alias("source_docs"),
        F.sum(F.expr("docs * size")).alias("source_size"),
    )
    sources = _with_tilts(
        _with_targets(sources, weights, budget, max_repeats), histogram, max_repeats
    )
    return _with_copy_counts(
        _with_sampling_priorities(
            join_group_stats(doc_sizes, sources, ["source_key"], "source_docs"),
            max_repeats,
        )
    )


def _with_targets(
    sources: DataFrame, weights: Sequence[float], budget: float, max_repeats: int
) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until no more sources are capped."""
    ranked = (
        order_groups(sources.withColumn("corpus", F.lit(0)), ["corpus"], ["source_key"])
        .scan(rank=position())
        .rows
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    weighted = materialize(
        ranked.select(*sources.columns, weight.alias("weight")), "mix-sources"
    )

    max_words = F.col("source_size") * float(max_repeats)
    level, prev_level = 0.0, -1.0
    while level > prev_level:
        is_capped = max_words <= level * F.col("weight")
        total_words, capped_words, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        level, prev_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        ), level
    return weighted.select(
        *sources.columns,
        F.least(max_words, prev_level * F.col("weight")).alias("target"),
    )


def _sampling_rate(max_repeats: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_repeats)))


def _with_tilts(
    sources: DataFrame, histogram: DataFrame, max_repeats: int
) -> DataFrame:
    """Add each source's `tilt` using Newton's method, falling back to bisection if a step would leave the bracket."""
    tilt, low, high, target = map(F.col, ("tilt", "low", "high", "target"))
    log_ratio = F.log(F.try_divide(target, "source_size"))
    max_tilt = F.lit(math.log(max_repeats) + 1)
    # The initial guess assumes that every document has the mean size.
    initial_tilt = F.least(
        log_ratio * F.try_divide("source_docs", "source_size"), max_tilt
    )
    state = sources.withColumns(
        {
            "tilt": F.when(
                target >= max_repeats * F.col("source_size"), max_tilt
            ).otherwise(initial_tilt),
            "low": F.least(log_ratio, F.lit(0.0)),
            "high": max_tilt,
        }
    )

    expected_words = F.col("docs") * F.col("size") * _sampling_rate(max_repeats)
    curvature = F.when(
        _sampling_rate(max_repeats) < max_repeats, expected_words * F.col("size")
    )
    gradient = F.col("words") - target
    has_converged = F.abs(gradient) <= _RELATIVE_TOLERANCE * target
    new_low = F.when(gradient < 0, tilt).otherwise(low)
    new_high = F.when(gradient > 0, tilt).otherwise(high)
    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    new_tilt = F.when(
        (new_low < newton_tilt) & (newton_tilt < new_high), newton_tilt
    ).otherwise((new_low + new_high) / 2)
    updates = {
        "tilt": F.when(has_converged, tilt).otherwise(new_tilt),
        "low": new_low,
        "high": new_high,
    }

    state_table = RollingTable("mix-tilts")
    for _ in range(_MAX_NEWTON_STEPS):
        totals = histogram.join(state, "source_key").groupBy(*sources.columns, *updates)
        totals = totals.agg(
            F.sum(expected_words).alias("words"), F.sum(curvature).alias("hessian")
        )
        state = materialize(
            totals.withColumns(updates | {"is_solved": has_converged}), state_table
        )
        if state.filter("NOT is_solved").isEmpty():
            break
    else:
        _LOG.warning(
            "The rates of some sources still miss their targets after %d steps",
            _MAX_NEWTON_STEPS,
        )
    return state.select(*sources.columns, "tilt")


def _with_sampling_priorities(df: DataFrame, max_repeats: int) -> DataFrame:
    """Add the sampling `rate`, its floor (`whole`), the words added by rounding up (`spare`) and a sort key (`turn`).

    `turn` orders rows for rounding up by their hash-derived Pareto sampling priority (Rosén, 1997), so the probability
    of rounding up a rate is approximately its fractional part.
    """
    with_rates = df.withColumn("rate", _sampling_rate(max_repeats)).withColumn(
        "whole", F.floor("rate")
    )
    fraction = F.greatest(F.expr("rate - whole"), F.lit(1e-12))
    uniform_draw = (F.shiftrightunsigned(F.xxhash64(*_ROW_KEY), 12) + 0.5) / 2.0**52
    priority = F.log(uniform_draw / (1 - uniform_draw) * (1 - fraction) / fraction)
    extra_words = F.when(F.col("whole") < max_repeats, F.col("size")).otherwise(0)
    return with_rates.withColumns(
        {"spare": extra_words, "turn": F.struct(priority.alias("priority"), *_ROW_KEY)}
    )


def _with_copy_counts(df: DataFrame) -> DataFrame:
    """Add `copies` by rounding rates down, then rounding up in priority order until the source's target is met.

    The cumulative word count is computed per bin to avoid sorting a large source in a single task.
    """
    binned = df.withColumn("bin", F.floor(F.col("turn.priority") * _BINS_PER_UNIT))
    bin_totals = binned.groupBy("source_key", "bin").agg(
        F.expr("sum(whole * size) AS sure"), F.sum("spare").alias("spare")
    )
    source_window = Window.partitionBy("source_key")
    bin_offset = (
        F.sum("sure").over(source_window)
        + F.sum("spare").over(source_window.orderBy("bin"))
        - F.col("spare")
    )
    with_offsets = binned.join(
        bin_totals.select("source_key", "bin", bin_offset.alias("before_bin")),
        ["source_key", "bin"],
    )

    bin_window = Window.partitionBy("source_key", "bin").orderBy("turn")
    cumulative_words = F.col("before_bin") + F.sum("spare").over(
        bin_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_rounded_up = (F.col("spare") > 0) & (
        cumulative_words - F.col("spare") / 2 <= F.col("target")
    )
    return with_offsets.withColumn(
        "copies", F.col("whole") + is_rounded_up.cast("long")
    )


def _get_priority_cutoffs(plan: DataFrame) -> DataFrame:
    """Return each source's priority cutoff as the struct `last`.

    It holds the last sort key that is rounded up (`turn`), the number of rows tied on that key (`twins`), and how many
    of those are rounded up (`raised`).
    """
    source_cols = ["source_key", "source_docs", "tilt"]
    priority_counts = plan.groupBy(*source_cols, "bin", "turn").agg(
        F.count("*").alias("twins"), F.expr("count_if(copies > whole) AS raised")
    )
    return priority_counts.groupBy(*source_cols).agg(
        F.expr("max(struct(turn, twins, raised)) FILTER (WHERE raised > 0) AS last")
    )
