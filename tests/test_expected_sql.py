"""Check that each job with a SQL equivalent returns the same rows as its reference query."""

import pytest

from tests.support import assert_matches_sql
from zonekit.expected_sql import load_expected_sql

EXPECTED = load_expected_sql(partial=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_expected_sql(results, data_dir, job):
    assert_matches_sql(results[job].result(), data_dir, EXPECTED[job])
