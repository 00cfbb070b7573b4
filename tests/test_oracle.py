"""Each query with a SQL statement of its result is compared with DuckDB on the raw test tables."""

from __future__ import annotations

import pytest

from regionlake.plans import  news, staging
from tests.oracle import assert_same, duck

# The long search table is 428 rows per wide row; compare it on the smallest folder.
SMALL_CASES = [
    (staging.stage_searches, staging.STAGE_SEARCHES_SQL),
]


@pytest.fixture(scope="module")
def con(raw_dir):
    return duck(raw_dir)


@pytest.mark.parametrize("job,sql", SMALL_CASES, ids=[j.__name__ for j, _ in SMALL_CASES])
def test_matches_sql_small(spark, small_raw_dir, job, sql):
    assert_same(job(spark, small_raw_dir), duck(small_raw_dir), sql)
