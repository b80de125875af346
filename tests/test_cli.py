"""Tests for the CLI, run against the shared test Spark session."""

import re
from pathlib import Path

import pytest

from renewlens import Store
from renewlens.cli import main
from renewlens.plans.scoring import CHURN_MODEL_QUALITY
from renewlens.registry import QUERIES
from renewlens.sources.schemas import DAILY_OUTCOMES
from tests.support import collect_tuples


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_docs_catalogue_lists_all_queries():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE) == list(QUERIES)


def test_query_validates_parameters_and_writes_output(spark, awkward_dir, tmp_path):
    args = ["query", "top_customers_by_clv", awkward_dir]
    main([*args, "--set", "k=3", "--output", f"{tmp_path}/top"])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3
    with pytest.raises(SystemExit, match="are: k"):
        main([*args, "--set", "band=A"])


def test_jobs_run_end_to_end_from_csv_to_scores(spark, awkward_dir, tmp_path, capsys):
    delivery_dir = tmp_path / "delivery"
    clean_dir = f"{tmp_path}/clean"
    delivery_dir.mkdir()
    (delivery_dir / "prices.csv").write_text("header\n,Band A,£189\n")
    (delivery_dir / "renewals.csv").write_text(
        "header\n,a,1/1/2020,1,Plan Band A,Outside UK,Lost,,\n"
    )
    (delivery_dir / "supplemental.csv").write_text(
        "header\n,a,1/1/2015,Y,Limited,Roofing\n"
    )

    main(
        [
            "stage",
            str(delivery_dir),
            f"{tmp_path}/staging",
            "--namespace",
            "cli_staging",
        ]
    )
    main(["clean", capsys.readouterr().out.strip(), clean_dir])
    main(["merge-live", awkward_dir, clean_dir])
    main(["merge-changes", awkward_dir, clean_dir])
    main(["cube", clean_dir, f"{tmp_path}/cube"])
    main(["score", clean_dir, f"{tmp_path}/scores"])
    main(["obsolete", clean_dir])

    grand_total_df = (
        Store(spark, f"{tmp_path}/cube").read("churn_cube").filter("rolled_up = 15")
    )
    assert collect_tuples(grand_total_df.select("lost", "lost_revenue")) == [(1, 189)]
    assert (
        Store(spark, f"{tmp_path}/scores").read(CHURN_MODEL_QUALITY).first().test_rows
        == 0
    )
    assert capsys.readouterr().out == ""


def test_clean_store_queries_reflect_repairs_and_merges(spark, make_book, tmp_path):
    clean_dir = f"{tmp_path}/clean"
    repairs_path = tmp_path / "repairs.csv"
    repairs_path.write_text(
        "source_table,column_name,raw_value,proposed_value\nraw_renewals,prospectoutcome,won,Won\n"
    )
    renewals = [
        {"coref": "a", "prospectoutcome": "won"},
        {"coref": "b", "prospectoutcome": "Lost"},
    ]
    change = {"change_id": 1, "coref": "b", "changed_at": 0, "prospectoutcome": "won"}
    book = make_book(
        raw_renewals=renewals, raw_supplemental=renewals, renewal_changes=[change]
    )

    def fetch_first_row(*args):
        output_dir = f"{tmp_path}/answer-{len(list(tmp_path.iterdir()))}"
        main([*args, "--output", output_dir])
        return spark.read.parquet(output_dir).first()

    main(["clean", book.data_dir, clean_dir, "--repairs", str(repairs_path)])
    assert fetch_first_row("query", "outcome_summary", clean_dir).renewed_clients == 1
    main(["merge-changes", book.data_dir, clean_dir, "--repairs", str(repairs_path)])
    assert fetch_first_row("query", "outcome_summary", clean_dir).renewed_clients == 2
    statement = "SELECT count_if(prospectoutcome = 'Won') FROM renewal_profiles"
    assert fetch_first_row("sql", clean_dir, statement) == (2,)


def test_stream_processes_available_files_and_stops(spark, awkward_dir, tmp_path):
    main(
        [
            "stream",
            "daily-outcomes",
            awkward_dir,
            str(tmp_path),
            "--files-per-batch",
            "2",
        ]
    )
    store = Store(spark, str(tmp_path))
    assert store.last_number() == 2 and store.read(DAILY_OUTCOMES).count() > 0
