"""Ingest CSV extracts into the staging tables as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from renewlens.operators.aggregates import summarize
from renewlens.operators.joins import join_null_safe
from renewlens.plans.staging import STAGING_TABLES, write_staging
from renewlens.sources import files
from renewlens.sources.delivery import stream_lines
from renewlens.sources.schemas import FILE_LOADS
from renewlens.sources.store import Release, Store
from renewlens.streaming.sink import AVAILABLE_NOW, TriggerConfig, publish_batches


def start_staging(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    encoding: str = "UTF-8",
) -> StreamingQuery:
    """Append incoming records to the staging tables and malformed lines to `rejected_lines`.

    `output_dir` becomes a data folder that the other streams and the batch jobs can read. It is
    also a store containing `file_loads`, which counts lines only once they reach their target table.

    Each micro-batch is fully staged in its own folder before its files are moved into place.
    A restart moves only the remaining files, so every line is loaded exactly once.
    """
    batch_store = Store(spark, f"{output_dir}/batches", sole_writer=True)

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        if batch_store.last_number() < release.number:
            with batch_store.publish() as staged:
                write_staging(staged, batch_df)
        staged = batch_store.snapshot()
        for table in STAGING_TABLES:
            source = table.path_in(staged.folder)
            target = table.path_in(output_dir)
            if files.exists(spark, target) and staged.read(table).isEmpty():
                continue
            for name in files.list_names(spark, source):
                if name.endswith(".parquet"):
                    files.move(spark, f"{source}/{name}", f"{target}/{name}")

        load_stats = staged.read(FILE_LOADS)
        if release.has(FILE_LOADS):
            existing_stats = join_null_safe(
                release.read(FILE_LOADS), load_stats, FILE_LOADS.key, "left_semi"
            )
            sum_exprs = {
                name: F.sum(name) for name in load_stats.drop(*FILE_LOADS.key).columns
            }
            load_stats = summarize(
                existing_stats.unionByName(load_stats), FILE_LOADS.key, **sum_exprs
            )
        release.upsert(FILE_LOADS, load_stats)

    lines = stream_lines(spark, input_path, trigger.files_per_batch, encoding)
    return publish_batches(lines, output_dir, process_batch, trigger)
