import pytest

from starmart.plans import payments
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (payments.payment_mix_by_month_job, payments.PAYMENT_MIX_BY_MONTH_SQL),
    (payments.instalment_receivables_job, payments.INSTALMENT_RECEIVABLES_SQL),
    (payments.reconcile_payments_job, payments.RECONCILE_PAYMENTS_SQL),
], ids=["mix", "receivables", "balances"])
def test_matches_reference_sql(spark, job, sql, sf):
    assert_matches(job(spark, data_root(sf)), sql, data_root(sf), rel=1e-8)
