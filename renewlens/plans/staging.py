"""Load a delivery of CSV extracts into the staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewlens.operators.aggregates import union_with_label, summarize
from renewlens.session import run_concurrently
from renewlens.sources import files
from renewlens.sources.catalog import recreate_namespace
from renewlens.sources.delivery import REJECTED, SKIPPED, read_lines, route_lines
from renewlens.sources.schemas import EXTRACTS, FILE_LOADS, REJECTED_LINES
from renewlens.sources.store import Release, Snapshot, Store

NAMESPACE = "renewlens_staging"
STAGING_TABLES = (*EXTRACTS.values(), REJECTED_LINES)


def stage_delivery(
    spark: SparkSession,
    input_path: str,
    staging_dir: str,
    namespace: str = NAMESPACE,
    encoding: str = "UTF-8",
) -> Snapshot:
    """Replace the four staging tables with the delivery's records, stored as strings.

    Malformed lines go to `rejected_lines`, and `file_loads` records the loaded, rejected and
    skipped line counts per file. The tables are then registered in `namespace`. The returned
    snapshot's `folder` can be used as the `data_dir` of the cleaning job and the queries.
    """
    with Store(spark, staging_dir).publish() as release:
        write_staging(release, read_lines(spark, input_path, encoding))
    recreate_namespace(spark, namespace, release.folder, [*STAGING_TABLES, FILE_LOADS])
    return release


def write_staging(release: Release, lines_df: DataFrame) -> None:
    """Write the staging tables and `file_loads` in a single pass over the input lines.

    The output is partitioned by destination, and each table's partition is moved to the table's
    path. Its files therefore also contain lineage columns and the other tables' columns as nulls.
    """
    spark = release.spark
    lines_dir = f"{release.folder}/lines"
    routed_df = route_lines(lines_df)
    routed_df.write.partitionBy("destination").parquet(lines_dir)
    routed_df = spark.read.schema(routed_df.schema).parquet(lines_dir)
    audits = [
        (FILE_LOADS, _file_loads(routed_df)),
        (REJECTED_LINES, _rejected_lines(routed_df)),
    ]
    run_concurrently(spark, [partial(release.write, table, df) for table, df in audits])
    for table in EXTRACTS.values():
        partition_dir = f"{lines_dir}/destination={table.name}"
        if files.exists(spark, partition_dir):
            files.move(spark, partition_dir, table.path_in(release.folder))
        else:
            release.write(table, routed_df.select(table.schema.names).limit(0))


def staged_lines(snapshot: Snapshot) -> DataFrame:
    """Return one row per staged line, with either its parsed `fields` or its `rejected_line`."""
    loaded_dfs = {
        extract: snapshot.read(table).select(
            F.array(*table.schema.names).alias("fields")
        )
        for extract, table in EXTRACTS.items()
    }
    rejected_df = snapshot.read(REJECTED_LINES).select(
        "extract_name", F.col("line_text").alias("rejected_line")
    )
    return union_with_label(loaded_dfs, "extract_name").unionByName(
        rejected_df, allowMissingColumns=True
    )


def _file_loads(routed_df: DataFrame) -> DataFrame:
    destination = F.col("destination")
    return summarize(
        routed_df,
        FILE_LOADS.key,
        loaded_rows=F.count_if(~destination.isin(REJECTED, SKIPPED)),
        rejected_rows=F.count_if(destination == REJECTED),
        skipped_lines=F.count_if(destination == SKIPPED),
    )


def _rejected_lines(routed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, with line numbers relative to the file rather than the split."""
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = summarize(
        routed_df, ["file_name", "split"], lines_before=running_count - F.count("*")
    )
    return (
        routed_df.filter(F.col("destination") == REJECTED)
        .join(
            offsets_df.filter(F.col("lines_before") > 0), ["file_name", "split"], "left"
        )
        .withColumn("line_no", F.col("line_no") + F.zeroifnull("lines_before"))
        .select(REJECTED_LINES.schema.names)
    )
