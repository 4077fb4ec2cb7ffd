"""Helpers for parallelism and for checkpointing to shared storage, where data survives executor loss."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Where none is set, a single-machine session gets a temporary one, which goes when Python exits so
    that no patient rows stay behind. A cluster has to name its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/wardline-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint so downstream steps do not recompute it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the partition count for persisted state, taken from `spark.sql.shuffle.partitions`.

    If that is unset in local mode, use the default parallelism, since Spark's default is sized for a cluster.
    """
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Estimate the tasks needed for a row count, capped at the larger of shuffle partitions and default parallelism."""
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(1, min(math.ceil(rows / rows_per_task), max_tasks))


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
