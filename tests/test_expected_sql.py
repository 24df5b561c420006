"""Every job with a SQL statement of its result must agree with it at sf0.01 and on odd rows."""

import pytest

from lodgeline import jobs
from lodgeline.jobs import operators, targets
from lodgeline.jobs.expected import expected_sql_all
from tests.compare import assert_same, duckdb_for

CASES = sorted(expected_sql_all())


@pytest.mark.parametrize("job", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, folder):
    source = f"{data_dir}/{folder}"
    function = next(getattr(module, job) for module in (jobs, operators, targets) if hasattr(module, job))
    assert_same(function(spark, source), duckdb_for(source), expected_sql_all()[job])
