"""Helpers for comparing Spark results with SQL and with expected rows."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from renewlens.cleaning.renewals import cast_clients_to_int
from renewlens.operators.skew import HOT_KEY_ROWS_SETTING
from renewlens.sources.schemas import Table

LOW_HOT_KEY_THRESHOLD = {
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark, ddl: str, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return make_table_df(
        spark, Table("rows", schema), [dict(zip(schema.names, row)) for row in rows]
    )


def make_table_df(spark, table: Table, rows: list[dict]):
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def collect_multiset(df):
    return Counter(collect_tuples(df))


def final_plan(df) -> str:
    """Execute the DataFrame and return its physical plan, omitting initial plans replaced by AQE."""
    df.collect()
    plan_lines, skip_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if "== Initial Plan ==" in line:
            skip_indent = indent if skip_indent is None else min(skip_indent, indent)
        elif skip_indent is None or indent <= skip_indent:
            skip_indent = None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def rows_scanned(spark):
    """Count the rows scanned by all jobs in the block, keyed by file or directory name."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scan_counts = Counter()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    baseline_id = get_last_execution_id()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield scan_counts
    scans_by_accumulator = {}
    for execution_id in range(baseline_id + 1, get_last_execution_id()):
        metrics_text = status_store.executionMetrics(execution_id).mkString("\n")
        values = dict(re.findall(r"^(\d+) -> ([\d,]+)$", metrics_text, re.MULTILINE))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if path_match := re.search(
                r"^FileScan.*Location: [^\]]*/(\w+)(\.parquet)?\]", node.desc()
            ):
                accumulator_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_java(node.metrics())
                }
                if row_count := values.get(
                    accumulator_id := str(accumulator_ids["number of output rows"])
                ):
                    scans_by_accumulator[accumulator_id] = path_match[1], int(
                        row_count.replace(",", "")
                    )
    for table, row_count in scans_by_accumulator.values():
        scan_counts[table] += row_count


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
            data_dir,
        )
    assert len(actual) == len(expected), data_dir


def cast_to_query_types(df):
    """Cast `clients` to the int type that queries return, if `df` has `band` and `clients`."""
    return cast_clients_to_int(df) if {"band", "clients"} <= set(df.columns) else df


def _column_types(table: pa.Table):
    return [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table):
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: repr([row[i] for i in non_float_indices]))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
