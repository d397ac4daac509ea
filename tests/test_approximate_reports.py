"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import os

import duckdb

from ledgerline.plans import reports
from ledgerline.plans.reference_sql import reference_sql
from tests.conftest import TABLES, data_root


def exact(data_dir: str, body: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    sql = reference_sql("fct_account_transaction").rsplit("SELECT * FROM fct_account_transaction", 1)[0]
    return con.execute(sql + body).fetchall()


def test_active_account_estimates(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    want = {(b, m): (a, c) for b, m, a, c in exact(data_dir, """
        SELECT f.account_branch_id, f.transaction_month, count(DISTINCT f.account_id),
               count(DISTINCT r.customer_id)
        FROM fct_account_transaction f
        LEFT JOIN customer_account_relationship r ON f.account_id = r.account_id
        GROUP BY 1, 2""")}
    got = {(r.account_branch_id, r.transaction_month): (r.approx_accounts, r.approx_customers)
           for r in reports.approx_active_accounts_by_branch_month(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for i in (0, 1):
        errors = [abs(got[k][i] - want[k][i]) / max(want[k][i], 1) for k in want]
        assert max(errors) <= 0.10
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_amount_quantile_ranks(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    amounts = {}
    for t, y, a in exact(data_dir, """
            SELECT transaction_type, transaction_year, amount FROM (
                SELECT DISTINCT transaction_id, transaction_type, transaction_year, amount
                FROM fct_account_transaction WHERE posted_flag)"""):
        amounts.setdefault((t, y), []).append(a)
    rows = reports.approx_amount_quantiles_by_type(spark, data_dir).collect()
    assert {(r.transaction_type, r.transaction_year) for r in rows} == amounts.keys()
    for r in rows:
        values = sorted(amounts[(r.transaction_type, r.transaction_year)])
        n = len(values)
        assert r.transaction_count == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, q)


def test_retained_customers_of_any_two_quarters(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    active = {}
    for quarter, customer in duckdb.sql(f"""
            SELECT DISTINCT date_trunc('quarter', t.transaction_date)::date, r.customer_id
            FROM '{data_dir}/account_transaction.parquet' t
            JOIN '{data_dir}/customer_account_relationship.parquet' r USING (account_id)
            WHERE r.active_flag AND upper(trim(t.transaction_status, ' ')) = 'POSTED'""").fetchall():
        active.setdefault(quarter, set()).add(customer)
    got = {(r.first_quarter, r.later_quarter): (r.first_customers, r.retained_customers)
           for r in reports.retained_customers(spark, data_dir).collect()}
    assert got.keys() == {(a, b) for a in active for b in active if a < b}
    first = [abs(n - len(active[a])) / len(active[a]) for (a, _), (n, _) in got.items()]
    both = [abs(n - len(active[a] & active[b])) / len(active[a] | active[b])
            for (a, b), (_, n) in got.items()]
    for errors in (first, both):
        assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
