"""Every job with a reference SQL statement returns exactly its rows, on the
smallest tables and on the small tables rich in NULLs, repeats and bad codes."""

import pytest

from helpers import assert_same_rows
from tradelens import jobs
from tradelens.reference_sql import sql_files

# Jobs whose name differs from the statement's.
RENAMED = {
    "read_country_codes": jobs.read_country_codes_member,
    "read_product_codes": jobs.read_product_codes_member,
}
CASES = sorted(sql_files())


def job_for(name):
    return RENAMED.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    from tradelens.reference_sql import statement

    path = f"{data_dir}/{folder}"
    assert_same_rows(job_for(name)(spark, path), statement(name), path)
