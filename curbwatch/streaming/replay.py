"""Replay stored topics through a streaming job, from the first message to the last."""

import math
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.schemas import Feed
from curbwatch.session import get_shuffle_parallelism
from curbwatch.sources.tables import read_messages, read_table, table_path
from curbwatch.sources.topics import FolderSource
from curbwatch.storage import Folder, ScratchFolder
from curbwatch.streaming.app import StreamApp

MIN_BATCHES_SETTING = "spark.curbwatch.replay.minBatches"

# Bytes of stored messages per state partition per micro-batch.
_MIN_BYTES_PER_PARTITION = 2 * 2**20
_TARGET_BYTES_PER_PARTITION = 32 * 2**20
_MAX_BYTES_PER_PARTITION = 64 * 2**20
_MIN_PARTITIONS = 4


def replay[Output](
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    add_job: Callable[[StreamApp], Output],
    keeps_state: bool = True,
    min_batches: int = 1,
) -> Output:
    """Run a job over the given topics in `data_dir`, using scratch storage, and return the result of `add_job`.

    A stateful job receives large topics in consecutive broker-time slices, restarting from its checkpoint
    for each, so that its watermark keeps the state small. Otherwise topics are read in place, in
    micro-batches of bounded size. The replay fails if a source file is deleted while it runs.
    """
    source_folders = {
        feed: Folder(spark, table_path(data_dir, f"{feed}_messages")) for feed in feeds
    }
    total_bytes = sum(folder.size_in_bytes() for folder in source_folders.values())
    partition_count = _choose_state_partition_count(spark, total_bytes)
    batch_bytes = partition_count * _MAX_BYTES_PER_PARTITION
    required_batches = math.ceil(total_bytes / batch_bytes)
    requested_batches = max(min_batches, int(spark.conf.get(MIN_BATCHES_SETTING, "1")))
    # Source files are not ordered by time, so only stateless jobs can be batched by file.
    batch_by_file = not keeps_state and required_batches >= requested_batches
    slice_count = 1 if batch_by_file else max(required_batches, requested_batches)

    work_dir = ScratchFolder(spark, "replay")
    staging_dir = ScratchFolder(spark, "replayed-topics")
    topics = (
        source_folders
        if slice_count == 1
        else {feed: (staging_dir / feed).create() for feed in feeds}
    )
    app = StreamApp(
        spark,
        sources={
            feed: FolderSource(
                folder.path,
                max_batch_bytes=batch_bytes if batch_by_file else None,
                expire=False,
            )
            for feed, folder in topics.items()
        },
        checkpoints=work_dir / "checkpoints",
        outputs=work_dir / "outputs",
        danger_zones=partial(read_table, spark, data_dir, "danger_zones"),
        state_partitions=partition_count,
        name_suffix=f"-replay-{uuid.uuid4().hex[:8]}",
    )
    output = add_job(app)

    slices_dir = staging_dir / "slices"
    if slice_count > 1:
        _write_slices(
            {feed: read_messages(spark, data_dir, feed) for feed in feeds},
            slices_dir,
            slice_count,
            partition_count,
        )
    for index in range(slice_count):
        for feed in (slices_dir / f"slice={index}").children():
            (slices_dir / f"slice={index}" / feed).move_to(
                staging_dir / feed.removeprefix("feed=") / str(index)
            )
        if index == slice_count - 1:
            app.end_input()
        app.catch_up()
    staging_dir.discard()
    return output


def _choose_state_partition_count(spark: SparkSession, total_bytes: int) -> int:
    """Choose a partition count: small partitions up to one per core, then more only once they reach the target size.

    Each stateful task reports on all partitions, so driver traffic grows quadratically with the partition count.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_PARTITION
    )
    return min(
        get_shuffle_parallelism(spark),
        max(_MIN_PARTITIONS, usable_cores, total_bytes // _TARGET_BYTES_PER_PARTITION),
    )


def _write_slices(
    topics: dict[Feed, DataFrame],
    folder: Folder,
    slice_count: int,
    files_per_slice: int,
) -> None:
    """Write the topics as up to `slice_count` slices split at broker-time quantiles. Rows in a slice are unsorted."""
    messages = reduce(
        DataFrame.union,
        (df.withColumn("feed", F.lit(feed.value)) for feed, df in topics.items()),
    )
    timestamped = messages.withColumn(
        "broker_us", F.unix_micros("msg_timestamp").cast("double")
    )
    boundaries = timestamped.approxQuantile(
        "broker_us", [i / slice_count for i in range(1, slice_count)], 0.1 / slice_count
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol="broker_us",
        outputCol="number",
    )
    sliced = bucketizer.transform(timestamped).selectExpr(
        "*", "int(number) AS slice", f"msg_offset % {files_per_slice} AS file"
    )
    rebalanced = sliced.hint("rebalance", "slice", "file").select(
        *messages.columns, "slice"
    )
    rebalanced.write.partitionBy("slice", "feed").parquet(folder.path)
