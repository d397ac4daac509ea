"""Matched transfers against taking pairs one by one. All transactions are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from ledgerline.operators.transfers import matched_transfers
from tests.rows import raw_frame

START = dt.date(2026, 2, 25)


def _frames(spark, rows, holders):
    transactions = raw_frame(spark, "account_transaction", [
        {"transaction_id": i, "account_id": account, "transaction_date": START + dt.timedelta(day),
         "signed_amount": D(amount), "transaction_status": status}
        for i, account, day, amount, status in rows])
    return transactions, raw_frame(spark, "customer_account_relationship", [
        {"relationship_id": i, "customer_id": customer, "account_id": account}
        for i, (customer, account) in enumerate(holders)])


def test_the_same_pairs_as_one_by_one(spark):
    rng = random.Random(8)
    holders = [(rng.randrange(6), account) for account in range(9) for _ in range(2)]
    rows = [(i, rng.randrange(9), rng.randrange(12), rng.choice([-2, -1, 1, 2]), " posted ")
            for i in range(400)]
    related = {(a, b) for x, a in holders for y, b in holders if x == y and a != b}
    pairs = sorted((credit[2] - debit[2], debit[0], credit[0], debit[1], credit[1], credit[3])
                   for debit in rows for credit in rows
                   if debit[3] < 0 and debit[3] + credit[3] == 0 and (debit[1], credit[1]) in related
                   and 0 <= credit[2] - debit[2] <= 3)
    taken, want = set(), set()
    for days, debit, credit, source, target, amount in pairs:
        if not {debit, credit} & taken:
            taken |= {debit, credit}
            want.add((debit, credit, source, target, D(amount), days))
    transactions, relationships = _frames(spark, rows, holders)
    got = matched_transfers(transactions.union(transactions), relationships).collect()
    assert len(want) > 50 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_what_is_no_transfer(spark):
    rows = [(1, 1, 0, -5, "POSTED"), (2, 2, 4, 5, "POSTED"), (3, 1, 0, 5, "POSTED"),
            (4, 2, 0, 5, "PENDING"), (5, 3, 0, 5, "POSTED"), (6, 2, -1, 5, "POSTED")]
    transactions, relationships = _frames(spark, rows, [(1, 1), (1, 2), (2, 3)])
    assert matched_transfers(transactions, relationships).count() == 0
