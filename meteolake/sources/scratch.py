"""Working space under `spark.checkpoint.dir`, which outlives the loss of any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meteolake.session import run_concurrently
from meteolake.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode, all tasks run on the driver and share its temporary directory.
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under a per-application directory that can be deleted once the application ends."""
    return f"{_get_scratch_root(spark)}/meteolake-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialise(
    frame: DataFrame,
    label: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `frame` to scratch space and read it back.

    This truncates lineage, allows column pruning for each consumer, and gives the optimiser size statistics.
    """
    folder = scratch_folder(frame.sparkSession, label)
    frame.write.parquet(folder, partitionBy=partition_by, compression=compression)
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(files.remove, frame.sparkSession, folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialise_all(**frames: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark, [partial(materialise, frame, label) for label, frame in frames.items()]
    )


@contextmanager
def tidy() -> Iterator[None]:
    """On exit, delete only the scratch data materialised within this context.

    Intended for jobs that persist their results to tables.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield
