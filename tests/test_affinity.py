"""Products reviewed together: against SQL, and with a very active customer."""

from __future__ import annotations

import pytest
from revista.plans import reports
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_related_products_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(reports.products_reviewed_together(spark, tables), tables, reports.PRODUCTS_REVIEWED_TOGETHER_SQL)
