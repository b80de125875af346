"""Spark session settings, shared scratch storage and concurrent job submission."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from renewlens.sources import files

T = TypeVar("T")

# Tuning only: these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
}

MAX_CONCURRENT_JOBS = 8

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("renewlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without one; it gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="renewlens-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/renewlens-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so the result survives executor loss.

    `DataFrame.checkpoint` would retain the plan's size estimate, which squares with every
    self-join in a loop. A written table gives Spark an accurate size for broadcast decisions.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_paths[materialized_df] = path
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. Call only when it is no longer needed.

    This is a no-op for any other DataFrame, so it only deletes directories this process created.
    """
    if path := _scratch_paths.pop(df, None):
        files.remove_folder(df.sparkSession, path)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle.

    Tasks inherit the caller's job group. Results keep input order; the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
