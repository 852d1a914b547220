import duckdb
import pytest

from shelfrank.llm import queries
from shelfrank.sources.inputs import input_path
from tests.comparison import assert_same_rows

REFERENCE_SQL = {
    queries.substring_dedup: queries.REMAINING_WORDS_SQL,
    queries.decontamination: queries.BENCHMARK_HITS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(input_path(sample_dir, name)).create(name)
        assert_same_rows(
            query(spark, sample_dir),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )
