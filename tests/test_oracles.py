"""Every job with reference SQL returns exactly the rows its DuckDB statement states."""

import pytest

from compare import diff_results, duckdb_over
from ledgerloom import jobs
from ledgerloom.oracles import ORACLE_SQL

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duckdb_over(f"{data_dir}/{name}") for name in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, connections, name, dataset):
    source = f"{data_dir}/{dataset}"
    result = getattr(jobs, name)(spark, source)
    problem = diff_results(result, connections[dataset], ORACLE_SQL[name])
    assert problem is None, problem


def test_every_reference_has_a_job():
    assert all(hasattr(jobs, name) for name in ORACLE_SQL)
