"""Tests for reading CSV deliveries. The malformed lines are synthetic."""

import random

import pytest

from renewlens.plans.staging import STAGING_TABLES, stage_delivery
from renewlens.sources.delivery import REJECTED, read_lines, route_lines
from renewlens.sources.schemas import EXTRACT_LINES, EXTRACTS, FILE_LOADS
from tests import books
from tests.books import csv_line
from tests.support import (
    collect_multiset,
    rows_scanned,
    settings,
    make_table_df,
    collect_tuples,
)


def make_price_lines(spark, texts):
    rows = [
        {"extract_name": "prices", "line_no": 2, "line_text": text} for text in texts
    ]
    return make_table_df(spark, EXTRACT_LINES, rows).selectExpr("*", "0 AS split")


def get_staged_records(lines_df, extract_name):
    table = EXTRACTS[extract_name]
    return (
        route_lines(lines_df)
        .filter(f"destination = '{table.name}'")
        .select(table.schema.names)
    )


def get_rejected_lines(lines_df):
    return route_lines(lines_df).filter(f"destination = '{REJECTED}'")


def test_csv_round_trip_preserves_arbitrary_values(spark):
    rng = random.Random(1)
    alphabet = [*"a ,\"\\'#\t\ré😀", chr(0), chr(0xFEFF), chr(0xFFFF)]

    def gen_value():
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(alphabet, k=rng.randrange(5)))
        )

    rows = [(gen_value(), gen_value(), gen_value()) for _ in range(3000)] + [
        (None, '", ' * 100_000, "")
    ]
    lines_df = make_price_lines(spark, map(csv_line, rows))
    assert collect_tuples(get_staged_records(lines_df, "prices")) == rows
    assert get_rejected_lines(lines_df).count() == 0


def test_malformed_lines_are_rejected_verbatim(spark):
    malformed = [
        "a,b",
        "a,b,c,d",
        " ",
        'a,b"c,d',
        'a,"b"c,d',
        'a, "b",c',
        'a,b,"c',
        'a,"b\\"",c"',
    ]
    lines_df = make_price_lines(spark, [*malformed, ""])
    assert [
        row.line_text for row in get_rejected_lines(lines_df).collect()
    ] == malformed
    assert get_staged_records(lines_df, "prices").count() == 0


def test_csv_files_are_routed_to_extracts_by_file_name(spark, tmp_path):
    (tmp_path / "Prices.csv").write_text(
        ",Band,Price\r\n,A,£1\r\n\r\n,B\x1fb,2\r\n", "utf-8-sig"
    )
    (tmp_path / "prices_002.csv").write_text(',band,price\n,"C, upper",""\ncut short')
    (tmp_path / "notes.csv").write_text("note\nhello\n")
    lines_df = read_lines(spark, str(tmp_path))
    assert sorted(
        collect_tuples(get_staged_records(lines_df, "prices").drop("dummy"))
    ) == [
        ("A", "£1"),
        ("B\x1fb", "2"),
        ("C, upper", ""),
    ]
    assert sorted(
        collect_tuples(get_rejected_lines(lines_df).select("file_name", "line_text"))
    ) == [
        ("notes.csv", "hello"),
        ("prices_002.csv", "cut short"),
    ]


def test_read_lines_supports_latin1_and_rejects_utf16(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(",band,price\n,A,£1\n", "iso-8859-1")
    lines_df = read_lines(spark, str(tmp_path), encoding="ISO-8859-1")
    assert collect_tuples(get_staged_records(lines_df, "prices")) == [(None, "A", "£1")]
    with pytest.raises(ValueError, match="UTF-16"):
        read_lines(spark, str(tmp_path), encoding="UTF-16")


def test_csv_files_and_line_table_stage_identically_in_one_scan(spark, tmp_path):
    extra_files = {
        "prices_blank_first.csv": ["", ",A,1", "   ", "\t", "", ",B,2", "short"],
        "prices_header_again.csv": [",band,price", ",band,price"],
        "prices_header_only.csv": [",band,price"],
        "prices_many_splits.csv": ["header", *[",A,1"] * 5000, "late reject"],
    }
    lines = books.generate_edge_case_tables()["extract_lines"] + [
        {
            "extract_name": "prices",
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for name, texts in extra_files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    lines = [line for line in lines if not line["file_name"].startswith(".")]
    delivery_dir = books.write_csv_files(tmp_path / "delivery", lines)
    books.write_part_file(tmp_path, "extract_lines", lines)
    line_table_path = EXTRACT_LINES.path_in(tmp_path)

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with rows_scanned(spark) as scanned:
        from_table = stage_delivery(spark, line_table_path, f"{tmp_path}/a", "alike")
        with settings(spark, small_split_conf):
            from_files = stage_delivery(spark, delivery_dir, f"{tmp_path}/b", "alike")

    assert scanned["delivery"] == scanned["extract_lines"] == len(lines)
    for table in (*STAGING_TABLES, FILE_LOADS):
        assert collect_multiset(from_files.read(table)) == collect_multiset(
            from_table.read(table)
        )
    load_counts = {
        row.file_name: row[2:] for row in from_files.read(FILE_LOADS).collect()
    }
    assert [load_counts[name] for name in extra_files] == [
        (2, 3, 2),
        (1, 0, 1),
        (0, 0, 1),
        (5000, 1, 1),
    ]
    assert sum(map(sum, load_counts.values())) == len(lines)
