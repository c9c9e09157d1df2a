"""Silver jobs against their reference SQL on the export tables."""

import pytest

from reviewlake.plans import entities as E
from tests.compare import assert_same
from tests.conftest import tables

CASES = [
    (E.review_silver, E.REVIEW_SILVER_SQL),
    (E.business_silver, E.BUSINESS_SILVER_SQL),
    (E.user_silver, E.USER_SILVER_SQL),
    (E.tip_silver, E.TIP_SILVER_SQL),
    (E.checkin_silver, E.CHECKIN_SILVER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_silver_matches_sql(spark, job, sql, scale):
    d = tables(scale)
    assert_same(job(spark, d), d, sql)
