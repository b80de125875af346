from pathlib import Path
from urllib.parse import urlparse

import pytest

from renewlens.llm.frames import materialize_and_clean_shuffle, stored_step
from tests.support import collect_tuples


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_nested_steps_delete_only_intermediate_tables(spark):
    intermediate_dirs = []

    @stored_step
    def double_ids(df):
        materialized_df = materialize_and_clean_shuffle(df)
        intermediate_dirs.append(get_table_dir(materialized_df))
        return materialize_and_clean_shuffle(materialized_df.selectExpr("2 * id AS id"))

    @stored_step
    def make_odd_ids(df):
        even_df = double_ids(df)
        intermediate_dirs.append(get_table_dir(even_df))
        assert [path.exists() for path in intermediate_dirs] == [False, True]
        return even_df.selectExpr("id + 1 AS id")

    input_df = materialize_and_clean_shuffle(spark.range(3))
    assert sorted(collect_tuples(make_odd_ids(input_df))) == [(1,), (3,), (5,)]
    assert (
        not any(path.exists() for path in intermediate_dirs) and input_df.count() == 3
    )


def test_failed_step_deletes_intermediate_tables(spark):
    intermediate_dirs = []

    @stored_step
    def failing_step():
        intermediate_dirs.append(
            get_table_dir(materialize_and_clean_shuffle(spark.range(3)))
        )
        raise ValueError("Made up for the test.")

    with pytest.raises(ValueError):
        failing_step()
    assert not intermediate_dirs[0].exists()
