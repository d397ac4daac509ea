"""Duplicate customers against a comparison of everyone with everyone. Names are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from ledgerline.operators.duplicates import duplicate_customers
from tests.rows import raw_frame


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _expected(people: dict, changes: int):
    pairs = {(a, b): d for a, b in combinations(sorted(people), 2) if people[a][0] == people[b][0]
             and (d := _distance(people[a][1], people[b][1])) <= changes}
    group = {i: i for i in people}
    for _ in people:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {(a, b, d, group[a]) for (a, b), d in pairs.items()}


@pytest.mark.parametrize("changes", [1, 2, 3])
def test_pairs_and_groups_equal_brute_force(spark, changes):
    rng, people = random.Random(changes), {}
    for i in range(400):
        name = lambda most: "".join(rng.choices("aé", k=rng.randrange(2, most)))
        people[i - 200] = dt.date(1990, 1, 1 + i % 3), name(6), name(6)
    rows = [{"customer_id": i, "date_of_birth": born, "first_name": f" {first.upper()}",
             "last_name": f"{last}\t"} for i, (born, first, last) in people.items()]
    got = duplicate_customers(raw_frame(spark, "bank_customer", rows), changes).collect()
    names = {i: (born, f"{first} {last}") for i, (born, first, last) in people.items()}
    assert {tuple(r) for r in got} == _expected(names, changes)


def test_incomplete_records_match_nobody(spark):
    born = dt.date(1980, 2, 2)
    rows = [{"customer_id": i, "date_of_birth": day, "first_name": first, "last_name": last}
            for i, (day, first, last) in enumerate([
                (None, "Ann", "Lee"), (None, "Ann", "Lee"), (born, None, "Lee"), (born, " ", "Lee"),
                (born, "Ann", None), (born, "Ann", "\t"), (born, "ANN  B", "Lee"),
                (born, "Ann b", " lee")])]
    got = duplicate_customers(raw_frame(spark, "bank_customer", rows)).collect()
    assert [tuple(r) for r in got] == [(6, 7, 0, 6)]
    assert duplicate_customers(raw_frame(spark, "bank_customer", [])).count() == 0
