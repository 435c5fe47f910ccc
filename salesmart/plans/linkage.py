"""Find accounts of two channels that belong to one person, though they share no email.

Pairs are judged by how well names, phone, postal code and city agree.  How
much each agreement says is learned from the tables themselves: random pairs
show how often strangers agree, and expectation-maximisation over the
candidate pairs shows how often accounts of one person do.

Only pairs that share a block (see ``BLOCKS``) are candidates.  A block whose
pairs are very many, such as a placeholder phone number, is never compared as
a whole: its rows must share one more known fact, and another if that block
is large too.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import present
from salesmart.operators import checkpointed
from salesmart.sources import Sources

FACTS = ("first_name", "last_name", "phone", "postal_code", "city")
# What two accounts must share to be compared: any one of these.  Names count in either order.
BLOCKS = (("first_name", "last_name"), ("last_name", "postal_code"), ("first_name", "city"), ("phone",))
PHONE_DIGITS = 8
# Most pairs compared in one block before it is narrowed.
BLOCK_PAIRS = 100_000
# Strangers that each row is compared with, on average, to learn how often they agree.
STRANGERS = 16
# Levels of agreement of names, phone, postal code and city; level 0 stands for a missing value.
LEVELS = (5, 3, 3, 3)
# Weight of the first guess against the pairs that are learned from.
PRIOR_PAIRS = 10.0


def _tidy(column: Column) -> Column:
    """Lower case without outer white space; null if nothing is left."""
    text = F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    return F.when(present(text), text)


def film_people(src: Sources) -> DataFrame:
    """``id`` and ``FACTS`` of every film account."""
    homes = src.film_address.select("address_id", "phone", "postal_code", "city_id")
    return (src.film_customer.select(F.col("customer_id").alias("id"), "first_name", "last_name", "address_id")
            .join(homes, "address_id", "left").join(src.film_city.select("city_id", "city"), "city_id", "left")
            .select("id", *FACTS))


def music_people(src: Sources) -> DataFrame:
    """``id`` and ``FACTS`` of every music account."""
    return src.music_customers.select(F.col("customer_id").alias("id"), *FACTS)


def _blocked(people: DataFrame) -> DataFrame:
    """One row per account and block: ``key``, the account as ``person``, and its other known facts as ``rest``."""
    def block(number: int, facts: tuple[str, ...]) -> Column:
        values = [F.left(F.col(f), F.lit(PHONE_DIGITS)) if f == "phone" else F.col(f) for f in facts]
        if facts == ("first_name", "last_name"):
            values = [F.least(*values), F.greatest(*values)]
        known = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in facts])
        rest = F.array_compact(F.array(*[F.concat(F.lit(f"{f}="), F.col(f)) for f in FACTS if f not in facts]))
        return F.when(known, F.struct(F.concat_ws("|", F.lit(str(number)), *values).alias("key"), rest.alias("rest")))

    blocks = F.array_compact(F.array(*[block(i, facts) for i, facts in enumerate(BLOCKS)]))
    return people.select(F.struct("id", *FACTS).alias("person"), F.explode(blocks).alias("block")).select("person", "block.*")


def _narrowed(blocked: DataFrame) -> DataFrame:
    """The same accounts in smaller blocks, whose keys name one more fact."""
    return (blocked.select("person", "key", "rest", F.posexplode("rest").alias("at", "fact"))
            .select("person", F.concat_ws("|", "key", "fact").alias("key"),
                    F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")))


def candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Accounts ``a`` and ``b`` that share a block; a pair comes once per block it shares."""
    sides, found = [_blocked(left), _blocked(right)], []
    while True:
        a, b = (side.groupBy("key").agg(F.count(F.lit(1)).alias(f"n_{name}"), F.max(F.size("rest")).alias(f"rest_{name}"))
                for side, name in zip(sides, "ab"))
        # Accounts that agree in all they tell can't be told apart any further.
        large = (F.col("n_a") * F.col("n_b") > BLOCK_PAIRS) & (F.least("rest_a", "rest_b") > 0)
        blocks = checkpointed(a.join(b, "key").select("key", large.alias("large")), "blocks")
        small = blocks.where("NOT large").select("key")
        found.append(sides[0].join(small, "key").select("key", F.col("person").alias("a"))
                     .join(sides[1].select("key", F.col("person").alias("b")), "key").select("a", "b"))
        if blocks.where("large").isEmpty():
            return reduce(DataFrame.unionByName, found)
        crowded = blocks.where("large").select("key")
        sides = [_narrowed(side.join(crowded, "key", "left_semi")) for side in sides]


def random_pairs(left: DataFrame, right: DataFrame, smaller: int) -> DataFrame:
    """Each account beside some of the other table, dealt by a hash of its facts."""
    deals = max(1, smaller // STRANGERS)
    def dealt(people: DataFrame, name: str) -> DataFrame:
        return people.select(F.pmod(F.xxhash64(F.lit(name), *FACTS), F.lit(deals)).alias("deal"), F.struct("id", *FACTS).alias(name))
    return dealt(left, "a").join(dealt(right, "b"), "deal").select("a", "b")


def agreement() -> Column:
    """How well ``a`` and ``b`` agree: a level for names, phone, postal code and city each."""
    def near(x: Column, y: Column) -> Column:
        initial = (F.least(F.length(x), F.length(y)) == 1) & (F.left(x, F.lit(1)) == F.left(y, F.lit(1)))
        return initial | (F.levenshtein(x, y, 1) >= 0)

    def level(fact: str) -> Column:
        x, y = F.col("a")[fact], F.col("b")[fact]
        return (F.when(x.isNull() | y.isNull(), 0).when(x == y, 3).when(F.levenshtein(x, y, 1) >= 0, 2).otherwise(1))

    first, last, other_first, other_last = (F.col(side)[f] for side in "ab" for f in FACTS[:2])
    same_first, same_last = first == other_first, last == other_last
    names = (F.when(first.isNull() | last.isNull() | other_first.isNull() | other_last.isNull(), 0)
             .when(same_first & same_last, 5)
             .when((first == other_last) & (last == other_first), 4)
             .when((same_first & near(last, other_last)) | (same_last & near(first, other_first)), 3)
             .when(same_first | same_last, 2).otherwise(1))
    return F.array(names, level("phone"), level("postal_code"), level("city"))


def match_probabilities(levels: np.ndarray, pairs: np.ndarray, strange: np.ndarray, strange_pairs: np.ndarray,
                        accounts: tuple[int, int]) -> np.ndarray:
    """Probability, for each row of ``levels``, that pairs agreeing so are one person.

    ``pairs`` counts the candidates with those levels; ``strange`` and
    ``strange_pairs`` are the same for random pairs.  Pairs that aren't
    candidates are taken for strangers.
    """
    every = float(accounts[0]) * accounts[1]
    by_chance, same = [], []
    for fact, count in enumerate(LEVELS):
        seen = np.bincount(strange[:, fact], strange_pairs, count + 1)[1:] + 0.5
        guess = 2.0 ** np.arange(count)
        by_chance.append(np.concatenate([[1.0], seen / seen.sum()]))
        same.append(np.concatenate([[1.0], guess / guess.sum()]))
    first_guess = [s.copy() for s in same]
    strangers = np.prod([by_chance[f][levels[:, f]] for f in range(len(LEVELS))], axis=0)
    matches = min(accounts) / 2
    for _ in range(1000):
        people = np.prod([same[f][levels[:, f]] for f in range(len(LEVELS))], axis=0) * matches
        found = people / (people + strangers * (every - matches))
        for fact, count in enumerate(LEVELS):
            seen = np.bincount(levels[:, fact], pairs * found, count + 1)[1:] + PRIOR_PAIRS * first_guess[fact][1:]
            same[fact][1:] = seen / seen.sum()
        before, matches = matches, min(max(float(pairs @ found), 1e-3), every / 2)
        if abs(matches - before) <= 1e-9 * before:
            break
    return found


def link_people(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left_id, right_id, match_probability`` of the accounts judged to be one person's.

    Both tables hold ``id`` and ``FACTS``.  Case, outer white space and signs
    in phone numbers don't matter; a missing fact speaks neither for nor
    against a match.  Ids are never compared.  If an id repeats with other
    facts, its best pair counts.
    """
    def tidied(people: DataFrame) -> DataFrame:
        digits = F.regexp_replace("phone", r"\D", "")
        return checkpointed(people.select("id", *[(F.when(present(digits), digits) if f == "phone" else _tidy(F.col(f))).alias(f)
                                                  for f in FACTS]), "people")

    left, right = tidied(left), tidied(right)
    accounts = left.count(), right.count()
    compared = checkpointed(candidate_pairs(left, right).select(
        F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id"), agreement().alias("levels")).distinct(), "compared")

    def patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        # At most one row per combination of levels.
        rows = pairs.groupBy("levels").count().collect()
        return np.array([r["levels"] for r in rows], int).reshape(-1, len(LEVELS)), np.array([r["count"] for r in rows], float)

    levels, pairs = patterns(compared)
    strangers = patterns(random_pairs(left, right, min(accounts)).select(agreement().alias("levels")))
    chances = match_probabilities(levels, pairs, *strangers, accounts) if len(levels) else []
    judged = left.sparkSession.createDataFrame(
        [(row.tolist(), float(p)) for row, p in zip(levels, chances) if p >= 0.5], "levels array<int>, match_probability double")
    return (compared.join(F.broadcast(judged), "levels").groupBy("left_id", "right_id")
            .agg(F.max("match_probability").alias("match_probability")))


def link_customers(src: Sources) -> DataFrame:
    """Film and music accounts judged to be one person's."""
    return (link_people(film_people(src), music_people(src))
            .withColumnsRenamed({"left_id": "film_customer_id", "right_id": "music_customer_id"}))
