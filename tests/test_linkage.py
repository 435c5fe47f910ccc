"""Linking accounts of one person.  All people are made up for the tests."""

from __future__ import annotations

import random

import pytest

from salesmart.plans import linkage
from salesmart.sources import Sources

SCHEMA = "id long, first_name string, last_name string, phone string, postal_code string, city string"


def _person(r: random.Random, number: int) -> tuple:
    name = lambda: "".join(r.choice("bdfklmnrst") + r.choice("aeiou") for _ in range(4))
    return (number, name(), name(), str(r.randrange(10 ** 9, 10 ** 10)), str(r.randrange(10000, 99999)), f"town {r.randrange(20)}")


@pytest.fixture(scope="module")
def people():
    """600 accounts, and a second table that holds 200 of these people among 400 others."""
    r = random.Random(1)
    left = [_person(r, i) for i in range(600)]
    right = [_person(r, 1000 + i) for i in range(400)]
    for i, (_, first, last, phone, code, city) in enumerate(left[:200]):
        right.append([(2000 + i, f" {first.upper()}\t", last, None, code, city), (2000 + i, last, first, phone, None, None),
                      (2000 + i, first[0], last, phone[:-1], code, None), (2000 + i, first, last[0] + last[2:], None, code, city)][i % 4])
    return left, right


def _linked(spark, left, right):
    return linkage.link_people(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)).collect()


def test_finds_people_written_down_differently(spark, people):
    found = _linked(spark, *people)
    right = sum(r.right_id == r.left_id + 2000 for r in found)
    assert right >= 190 and right >= 0.97 * len(found)
    assert all(0.5 <= r.match_probability <= 1 for r in found)


def test_a_shared_placeholder_is_not_compared_as_a_whole(spark, people, monkeypatch):
    monkeypatch.setattr(linkage, "BLOCK_PAIRS", 1000)
    left, right = ([(*p[:3], "0000000000", *p[4:]) for p in side] for side in people)
    tables = [spark.createDataFrame(side, SCHEMA) for side in (left, right)]
    assert linkage.candidate_pairs(*tables).count() < 0.2 * len(left) * len(right)
    found = {(r.left_id, r.right_id) for r in _linked(spark, left, right)}
    assert len({(i, 2000 + i) for i in range(200)} & found) >= 150


def test_candidates_are_the_pairs_that_share_a_block(spark, people):
    left, right = people[0][:150], people[1][380:]
    def blocks(p):
        _, first, last, phone, code, city = p
        return {("n", *sorted([first, last])), ("lp", last, code), ("fc", first, city), ("p", phone and phone[:8])} - {
            ("lp", last, None), ("fc", first, None), ("p", None)}
    expected = {(a[0], b[0]) for a in left for b in right if blocks(a) & blocks(b)}
    pairs = linkage.candidate_pairs(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA))
    assert {tuple(r) for r in pairs.select("a.id", "b.id").collect()} == expected


def test_strangers_missing_facts_and_empty_tables(spark, people, sf001):
    left, right = people
    assert len(_linked(spark, left, right[:400])) <= 2
    assert _linked(spark, [], right) == [] and _linked(spark, left, []) == []
    assert _linked(spark, [(None,) * 6, (1, "", " ", None, "", None)] * 3, [(None,) * 6, (2, None, None, "--", None, "")]) == []
    assert linkage.link_customers(Sources.from_root(spark, sf001)).count() <= 1


def test_accounts_alike_in_everything_all_link(spark, people, monkeypatch):
    monkeypatch.setattr(linkage, "BLOCK_PAIRS", 10)
    left, right = people
    twins = [(5000 + i, *left[0][1:]) for i in range(6)]
    found = {(r.left_id, r.right_id) for r in _linked(spark, left + twins, right + [(6000 + i, *left[0][1:]) for i in range(6)])}
    assert {(5000 + i, 6000 + k) for i in range(6) for k in range(6)} <= found
