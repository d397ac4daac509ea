"""People held under several customer numbers with differently spelled names."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.session import stored


def full_name(first: Column, last: Column) -> Column:
    """Lower-cased, with single spaces and none outside; NULL if either part is blank."""
    plain = lambda name: F.nullif(F.trim(F.regexp_replace(name, r"\s+", " ")), F.lit(""))
    return F.lower(F.concat(plain(first), F.lit(" "), plain(last)))


def _part(name: Column, length: Column, part: int, parts: int, shift: int = 0) -> Column:
    """Part number ``part`` of a name of ``length`` characters cut into ``parts``; from
    another name, the characters that stand ``shift`` places behind."""
    start, end = (F.floor(length * cut / parts).cast("int") for cut in (part, part + 1))
    return F.struct(length.alias("length"), F.lit(part).alias("part"),
                    F.substring(name, start + 1 + shift, end - start).alias("letters"))


def _places(changes: int) -> Iterator[tuple[int, int, int]]:
    """(surplus, part, shift): where a name that is longer by ``surplus`` can hold a part
    of another one unchanged, if at most ``changes`` letters differ.

    The shorter name is cut into one part more than there are changes, so one part has
    none. For some such part the changes before it are no more than the parts before it,
    and those behind it no more than the parts behind it, which bounds the shift.
    """
    for surplus in range(changes + 1):
        for part in range(changes + 1):
            behind = changes - part
            for shift in range(max(-part, surplus - behind), min(part, surplus + behind) + 1):
                yield surplus, part, shift


def duplicate_customers(customers: DataFrame, changes: int = 2) -> DataFrame:
    """Pairs of customers born on one day whose names differ by at most ``changes``
    inserted, deleted or replaced letters, and the group that each pair belongs to.

    Instead of comparing all people who share a birth date, names meet by a part that
    both hold. No pair is lost by that, see ``_places``, and only names that meet are
    compared in full. Customers without a birth date, first or last name don't count, nor
    do names of fewer letters than ``changes`` + 1.
    """
    name, length = F.col("name"), F.length("name")
    people = stored(customers.select(
        "customer_id", "date_of_birth", full_name(F.col("first_name"), F.col("last_name"))
        .alias("name")).where(F.col("date_of_birth").isNotNull() & (length > changes)), "people")
    parts = changes + 1
    held = people.select("*", F.explode(F.array(*[
        _part(name, length, part, parts) for part in range(parts)])).alias("key"))
    asked = people.select(
        F.col("customer_id").alias("other_id"), "date_of_birth", name.alias("other_name"),
        F.explode(F.array(*[_part(name, length - surplus, part, parts, shift)
                            for surplus, part, shift in _places(changes)])).alias("key"))
    distance = F.levenshtein("name", "other_name", changes)
    pairs = stored(
        held.join(asked, ["date_of_birth", "key"]).where("customer_id != other_id")
        .select(F.least("customer_id", "other_id").alias("customer_id"),
                F.greatest("customer_id", "other_id").alias("duplicate_customer_id"),
                distance.alias("name_distance"))
        .where("name_distance >= 0").distinct(), "duplicates")
    nodes = connected_components(pairs.select(F.col("customer_id").alias("a"),
                                              F.col("duplicate_customer_id").alias("b")))
    groups = nodes.groupBy("root").agg(F.min("node").alias("group_id"))
    members = nodes.join(groups, "root").select(F.col("node").alias("customer_id"), "group_id")
    return pairs.join(members, "customer_id").select(*pairs.columns, "group_id")
