"""Every deterministic job equals its reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck
from tidal.plans import logins, text


@pytest.mark.parametrize("job,sql", [(logins.greedy_fail_loop, logins.GREEDY_SQL),
                                     (logins.fail_next_success_within, logins.FAIL_NEXT_SUCCESS_WITHIN_SQL)])
def test_sparse_patterns_on_more_rows(spark, data_root, job, sql):
    """Patterns too rare for the smallest tables, checked one scale up."""
    tables = f"{data_root}/sf0.01"
    expected = duck(tables).execute(sql).df()
    assert len(expected) > 0
    assert_same(job(spark, tables).toPandas(), expected)
