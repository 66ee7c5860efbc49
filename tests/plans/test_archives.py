import math
from datetime import date

import pytest

from curbwatch.plans.archives.backfill import backfill_lifecycle
from curbwatch.plans.archives.compaction import (
    RowCountMismatch,
    validate_row_counts,
    compact_archive,
)
from curbwatch.plans.archives.id_conflicts import find_id_conflicts
from curbwatch.plans.archives.merge import merge_messages, initialize_archive
from curbwatch.plans.archives.reconciliation import reconcile_archive
from curbwatch.plans.archives.validation import validate_lifecycle
from curbwatch.schemas import MESSAGE
from curbwatch.storage import Folder
from tests.builders import (
    DAY,
    TICK,
    at,
    lifecycle_table,
    message,
    messages_table,
    point,
    points_table,
    step,
    table,
)
from tests.comparison import collect_sorted_rows


def test_compaction_removes_only_exact_duplicates_and_overwrites_on_rerun(
    spark, tmp_path
):
    nan_point = point(0, lat=math.nan)
    archive_df = points_table(
        spark, [nan_point, nan_point, {**nan_point, "kafka_ts": at(DAY)}, {}, {}, {}]
    )
    for _ in range(2):
        compacted_df = compact_archive(archive_df, str(tmp_path))
    expected = [(date(2025, 3, 3), 2), (date(2025, 3, 3), 3), (date(2025, 3, 4), 1)]
    assert collect_sorted_rows(compacted_df.select("ingest_date", "copies")) == expected
    assert len(list(tmp_path.glob("*/*.parquet"))) == 2
    with pytest.raises(RowCountMismatch, match="2025-03-03 has 2 rows, but 5"):
        validate_row_counts(compacted_df, compacted_df)


def test_merge_inserts_first_delivery_and_is_idempotent(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    points_table(spark, [point(0), point(0), {}]).write.parquet(archive_path)
    messages_df = messages_table(
        spark,
        [
            point(0, lat=5),
            point(1, lat=7),
            point(1, lat=6),
            point(2, event_id=""),
            None,
        ],
    )
    expected = [
        (None, None),
        ("", 10.0),
        ("point-0", 10.0),
        ("point-0", 10.0),
        ("point-1", 7.0),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                merge_messages(archive_path, messages_df).select("event_id", "lat")
            )
            == expected
        )


def test_initialize_archive_writes_once_and_rejects_partial_output(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    for name in ("new", "empty"):
        for df in (spark.range(3), spark.range(9)):
            initialize_archive(Folder(spark, str(tmp_path / name)), df)
        assert spark.read.parquet(str(tmp_path / name)).count() == 3
    (tmp_path / "crashed" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="crashed"):
        initialize_archive(Folder(spark, str(tmp_path / "crashed")), spark.range(3))


def test_backfill_overwrites_only_requested_date_partition(spark, tmp_path):
    times = [DAY - TICK, DAY, 2 * DAY - TICK, 2 * DAY]
    messages = [
        message({"origin": {"city": "Tavuloa"}}, time, offset)
        for offset, time in enumerate(times)
    ]
    messages_df = table(spark, MESSAGE, messages)
    day = date(2025, 3, 4)
    backfill_lifecycle(messages_df, str(tmp_path))
    files_before = set(tmp_path.glob("*/*.parquet"))
    backfilled_df = backfill_lifecycle(messages_df, str(tmp_path), day, day)
    assert {
        path.parent.name for path in files_before ^ set(tmp_path.glob("*/*.parquet"))
    } == {"ingest_date=2025-03-04"}
    assert collect_sorted_rows(backfilled_df.select("msg_offset", "origin.city")) == [
        (offset, "Tavuloa") for offset in range(4)
    ]


def test_invalid_rows_are_quarantined_with_all_failed_rules(spark, tmp_path):
    coordinates = {
        "origin_lat": 1.0,
        "origin_lon": 0.0,
        "destination_lat": 2.0,
        "destination_lon": 2.0,
    }
    valid_event = step(
        0, "REQUESTED", estimated_price=0.0, currency="AAA", **coordinates
    )
    invalid_event = {
        **valid_event,
        "event_id": "",
        "estimated_price": math.inf,
        "currency": "AAA\n",
    }
    output_path = tmp_path / "checked"
    validate_lifecycle(
        lifecycle_table(spark, [valid_event, invalid_event]), str(output_path)
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_path / "quality=clean")).select("event_id")
    ) == [("step-0",)]
    quarantine_df = spark.read.parquet(str(output_path / "quality=quarantine"))
    assert collect_sorted_rows(quarantine_df.select("broken_rules")) == [
        (["missing_id", "bad_price", "bad_currency"],)
    ]


def test_id_conflicts_distinguish_null_from_values_and_treat_nans_as_equal(spark):
    rows = [("copy", math.nan, None)] * 2 + [
        ("", 1.0, "x"),
        ("", math.nan, None),
        ("once", 1.0, "x"),
    ]
    conflicts_df = find_id_conflicts(
        table(spark, "event_id string, lat double, city string", rows)
    )
    assert collect_sorted_rows(conflicts_df) == [
        ("", 2, 2, "city,lat"),
        ("copy", 2, 1, ""),
    ]


def test_reconciliation_is_empty_when_time_ranges_do_not_overlap(spark):
    archive_df = points_table(spark, [point(0, kafka_ts=at(-TICK))])
    assert reconcile_archive(messages_table(spark, [point(0)]), archive_df).isEmpty()
