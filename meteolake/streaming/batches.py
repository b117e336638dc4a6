"""Run a streaming query whose micro-batches update persisted tables.

Readings can arrive arbitrarily late, so state cannot be evicted by a watermark and would grow without bound in Spark's
state store. It is kept in persisted tables instead. The streaming query parses and prunes each micro-batch and writes
it exactly once to a Parquet file sink (the journal). The sink's metadata log identifies the files in each batch, and a
regular batch job then merges each batch into the tables. Results do not depend on wall-clock time.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meteolake.sources import files
from meteolake.sources.scratch import tidy
from meteolake.sources.tables import CommitLog

_POLL_SECONDS = 2


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. By default, each micro-batch reads all available files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch read from the journal: its rows, file names and the progress that marks it as processed."""

    rows: DataFrame
    file_names: list[str]
    receipt: dict


def run_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[MicroBatch], None],
    every: timedelta | None = None,
    progress_log: CommitLog | None = None,
    journal: str | None = None,
) -> None:
    """Call `process_batch` on each micro-batch in order, resuming from the checkpoint in `folder`.

    `every` is the trigger interval. Without it, the query processes all available input and stops.

    The last batch may be replayed after a restart. If `process_batch` is not idempotent, it must commit the batch's
    `receipt` atomically with its rows, and the table it writes to must be passed as `progress_log`.
    """
    spark, journal = stream.sparkSession, journal or f"{folder}/journal"
    progress_log = progress_log or CommitLog(spark, f"{folder}/folded")
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    if every:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    else:
        writer = writer.trigger(availableNow=True)

    query = writer.start(journal, format="parquet")
    # Key progress by query id, because both the id and the batch numbering are tied to the checkpoint.
    key, finished = f"stream {query.id}", False
    try:
        while not finished:
            finished = query.awaitTermination(_POLL_SECONDS)
            for offset, file_names in _iter_committed_batches(
                spark, journal, *progress_log.head().progress.get(key, (0, 0))
            ):
                if file_names:
                    batch_df = spark.read.schema(stream.schema).parquet(
                        *[f"{journal}/{file}" for file in file_names]
                    )
                    with tidy():
                        process_batch(MicroBatch(batch_df, file_names, {key: offset}))
                progress_log.note({key: offset})
    finally:
        query.stop()


def _iter_committed_batches(
    spark: SparkSession, journal: str, batches_done: int, files_done: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield the end offset (cumulative batch and file counts) and file names of each unprocessed batch in the sink log.

    Every few batches, Spark writes a compacted log entry that includes all earlier files, and eventually deletes the
    entries before it. Batches whose entries have been deleted are yielded as part of the compacted entry.
    """
    log_dir = f"{journal}/_spark_metadata"
    for batch_id, entry in sorted(
        (int(entry.partition(".")[0]), entry)
        for entry in files.list_names(spark, log_dir)
    ):
        is_compact = entry.endswith(".compact")
        if batch_id == batches_done or (is_compact and batch_id > batches_done):
            _, *lines = files.read_text(spark, f"{log_dir}/{entry}").splitlines()
            file_names = [
                json.loads(line)["path"].rpartition("/")[2]
                for line in lines[files_done if is_compact else 0 :]
            ]
            batches_done, files_done = batch_id + 1, files_done + len(file_names)
            yield [batches_done, files_done], file_names
