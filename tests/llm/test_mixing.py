import math
import random
from collections import Counter

import pytest

from curbwatch.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import EDGE_CASE_ROWS, WORD_PATTERN, to_multiset, documents_table


def build_multi_source_rows() -> list[tuple]:
    """Build a large source, sources that hit the cap, a zero-word source, an all-duplicate source and edge cases."""
    rng = random.Random(0)
    doc_counts = {"big": 900, "Z": 60, "é": 200, "\U0001f695": 150, "￿": 8, None: 120}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (5000, "w\t" * 9000, "big"),
        (5001, None, ""),
        *[(5002, "same " * 50, "twins")] * 100,
    ]
    return rows + [(*row, None) for row in EDGE_CASE_ROWS]


def compute_water_filling_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        level = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if level * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        documents_table(spark, build_multi_source_rows(), ", source string")
    ).collect()


def test_source_allocations_match_capped_targets(plan):
    doc_sizes = [
        (doc_id, len(WORD_PATTERN.findall(text or "")), source)
        for doc_id, text, source in build_multi_source_rows()
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset(doc_sizes)
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    for source, target in compute_water_filling_targets(source_sizes).items():
        rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in plan
    )
    assert {row.copies for row in plan if row.size == 0} == {1}


def test_sampling_rates_follow_exponential_tilt_and_meet_targets(plan):
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-3
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(abs(row.copies - row.rate) <= 1 for row in rows)


def test_mix_matches_plan_regardless_of_partitioning(spark, plan, small_groups_are_hot):
    docs = documents_table(
        spark, build_multi_source_rows()[::-1], ", source string"
    ).repartition(5)
    mixed = mix_sources(docs)
    assert mixed.dtypes == docs.dtypes
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert to_multiset(mixed.select("doc_id", "source")) == to_multiset(expected)


def test_duplicate_rows_are_upsampled_only_to_target(spark):
    duplicate_docs = documents_table(
        spark, [(1, "three small words", "only")] * 10, ", source string"
    )
    assert to_multiset(mix_sources(duplicate_docs)) == to_multiset(
        duplicate_docs.take(1) * 15
    )


def test_mix_does_not_shuffle_text(spark):
    docs = documents_table(
        spark,
        [(n, "w " * (1 + n % 7), f"s{n % 3}") for n in range(300)],
        ", source string",
    )
    mixed = mix_sources(docs)
    assert len(mixed.collect()) > 300
    assert (
        "Exchange hashpartitioning"
        not in mixed._jdf.queryExecution().executedPlan().toString()
    )


def test_zero_word_corpus_is_unchanged(spark):
    blank_docs = documents_table(
        spark, [(1, None, "a"), (2, " ", None)], ", source string"
    )
    assert to_multiset(plan_mix(blank_docs).select("target", "taken", "copies")) == {
        (0.0, 0, 1): 2
    }
