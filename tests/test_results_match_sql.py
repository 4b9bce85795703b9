"""Compare every job that has reference SQL against that SQL on sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, executed_plan, discover_jobs_with_sql


@pytest.fixture(scope="module", params=list(discover_jobs_with_sql()))
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Return one job's comparison futures by dataset. They run concurrently because each leaves most cores idle."""
    job, sql = discover_jobs_with_sql()[request.param]

    def compare(data_dir: str) -> None:
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, sql, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            executed_plan(result_df).toString(),
        )

    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(compare, path) for name, path in data_dirs.items()}


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, data):
    comparisons[data].result()
