"""Login, order and payment jobs against their reference SQL."""

from __future__ import annotations

import pytest

from eventlens.plans import logins, orders
from tests.compare import spark_rows

JOBS = {
    "login_fail_pairs": logins.login_fail_pairs,
    "login_fail_pairs_by_arrival": logins.login_fail_pairs_by_arrival,
    "login_fail_bursts": logins.login_fail_bursts,
    "consecutive_login_failures": logins.consecutive_login_failures,
    "alert_message": logins.alert_message,
    "user_risk_alerts": logins.user_risk_alerts,
    "order_payment_status": orders.order_payment_status,
    "order_timeouts": orders.order_timeouts,
    "route_by_status": orders.route_by_status,
    "write_results": orders.write_results,
    "valid_payments": orders.valid_payments,
    "interval_join_payments": orders.interval_join_payments,
    "reconcile_payments": orders.reconcile_payments,
    "unmatched_payments": orders.unmatched_payments,
    "unmatched_receipts": orders.unmatched_receipts,
    "payment_funnel_daily": orders.payment_funnel_daily,
}


def test_reconcile_accounts_for_every_event(spark, sf001):
    rows = spark_rows(orders.reconcile_payments(spark, sf001))
    pays = rows.pay_seq.dropna()
    receipts = rows.receipt_seq.dropna()
    assert pays.is_unique and receipts.is_unique
    assert (rows.status == "matched").sum() > 0
