"""Control reports against reference queries over the same tables, clean and odd ones."""

import os

import pytest

from tests.compare import assert_same_rows, duck
from tillroll.plans import control as c

CASES = [
    (c.payment_reconciliation, c.PAYMENT_RECONCILIATION_SQL),
    (c.promotion_margin, c.PROMOTION_MARGIN_SQL),
    (c.channel_conversion, c.CHANNEL_CONVERSION_SQL),
    (c.stockout_episodes, c.STOCKOUT_EPISODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report(spark, tables_root, folder, job, sql):
    root = os.path.join(tables_root, folder)
    assert_same_rows(job(spark, root), duck(root, sql))
