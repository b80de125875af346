"""Read a delivery of CSV extracts and separate valid records from rejected lines.

A delivery is a directory of CSV files named after their extract (`live.csv`, `live_00042.csv`), or
a Parquet table with one row per line of those files. Records never span lines, so every file is
splittable. Lines are validated before parsing, because Spark's CSV parser would silently pad
short lines and accept malformed quoting.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from renewlens.functions.labels import first_match
from renewlens.sources.schemas import EXTRACT_LINES, EXTRACTS
from renewlens.sources.tables import stream_path, stream_reader

# Destinations for lines that are not loaded into a staging table.
SKIPPED, REJECTED = "skipped", "rejected"

# Matches a quoted field with inner quotes doubled, or an unquoted field. Possessive quantifiers
# keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# from_csv drops NUL and leaks U+FFFF into the next line it parses. The rare lines containing
# either character are parsed with a regex instead.
_RESERVED_CHARS = (chr(0), chr(0xFFFF))

# The parser never sees this null marker, so "" stays empty and only unquoted empty fields are null.
_CSV_OPTIONS = {"escape": '"', "nullValue": _RESERVED_CHARS[0]}


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a delivery's lines as `extract_name`, `file_name`, `split`, `line_no` and `line_text`.

    A task cannot know how many lines precede its file split, so `split` is the split's starting
    byte offset (0 for the first) and `line_no` is 1-based within that split.
    """
    if _is_line_table(path):
        return _with_default_split(
            spark.read.schema(EXTRACT_LINES.schema).parquet(path)
        )
    return _read_csv_lines(spark.read, path, encoding)


def stream_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Stream a delivery in the `read_lines` format, picking up new files as they arrive."""
    reader = stream_reader(spark, files_per_batch)
    if _is_line_table(path):
        return _with_default_split(
            reader.schema(EXTRACT_LINES.schema).parquet(stream_path(spark, path))
        )
    return _read_csv_lines(reader, path, encoding)


def route_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a `destination` and parse valid records into their staging columns.

    Headers and empty lines are `SKIPPED`. Well-formed lines with the expected field count go to
    their extract's table. All others are `REJECTED`; only rejected lines keep their `line_text`.
    """
    line = F.col("line_text")
    extract = F.col("extract_name")
    is_header = (F.col("split") == 0) & (F.col("line_no") == 1)
    routes = [(is_header | (line == ""), SKIPPED)]
    for name, table in EXTRACTS.items():
        is_valid = line.rlike(
            rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(table.schema) - 1}}}\z"
        )
        routes.append(((extract == name) & is_valid, table.name))
    routed_df = lines.withColumns(
        {
            "destination": first_match(routes, REJECTED),
            "has_reserved": line.contains(_RESERVED_CHARS[0])
            | line.contains(_RESERVED_CHARS[1]),
        }
    )

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    parsed_cols = {
        "fields": F.when(F.col("has_reserved"), F.transform(fields, _unquote))
    }
    sources = defaultdict(list)
    for table in EXTRACTS.values():
        is_target = F.col("destination") == table.name
        csv_line = F.when(is_target & ~F.col("has_reserved"), line)
        parsed_cols[table.name] = F.from_csv(
            csv_line, table.schema.simpleString(), _CSV_OPTIONS
        )
        for position, name in enumerate(table.schema.names):
            sources[name] += [
                f"{table.name}.{name}",
                F.when(is_target, F.get("fields", position)),
            ]
    return routed_df.withColumns(parsed_cols).select(
        "destination",
        *lines.drop("line_text").columns,
        F.when(F.col("destination") == REJECTED, line).alias("line_text"),
        *(F.coalesce(*values).alias(name) for name, values in sources.items()),
    )


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _with_default_split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("split", F.lit(0).cast("long"))


def _read_csv_lines(
    reader: DataFrameReader | DataStreamReader, path: str, encoding: str
) -> DataFrame:
    # Unlike the CSV source, the text source preserves blank lines and raw bytes.
    if "\n".encode(encoding) != b"\n":
        raise ValueError(
            f"Files in {encoding} cannot be cut into lines before they are decoded."
        )
    decoded = F.decode(F.col("value").cast("binary"), encoding)
    text = F.make_valid_utf8("value") if encoding.upper() == "UTF-8" else decoded
    file_name = F.col("_metadata.file_name")
    split_offset = F.col("_metadata.file_block_start")
    return reader.text(path).select(
        F.regexp_extract(F.lower(file_name), "^[a-z]*", 0).alias("extract_name"),
        file_name.alias("file_name"),
        _row_number_within_runs(F.xxhash64("_metadata.file_path", split_offset)).alias(
            "line_no"
        ),
        text.alias("line_text"),
        split_offset.alias("split"),
    )


def _row_number_within_runs(run_key: Column) -> Column:
    """Number rows in each task's read order, restarting at 1 whenever `run_key` changes."""

    def assign_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_row_number = None, 0
        for keys in map(np.asarray, filter(len, batches)):
            indices = np.arange(len(keys))
            run_starts = np.where(
                np.append(True, keys[1:] != keys[:-1]), indices, -np.inf
            )
            run_starts[0] = -last_row_number if keys[0] == last_key else 0
            row_numbers = (
                indices + 1 - np.maximum.accumulate(run_starts).astype(np.int64)
            )
            last_key = keys[-1]
            last_row_number = row_numbers[-1]
            yield pa.array(row_numbers)

    # Mark the UDF nondeterministic so filter pushdown cannot drop rows before they are numbered.
    return F.arrow_udf(assign_row_numbers, "long").asNondeterministic()(run_key)


def _unquote(field: Column) -> Column:
    return F.regexp_replace(F.nullif(field, F.lit("")), r'^"|"\z|"(")', "$1")
