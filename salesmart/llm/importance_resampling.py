"""Draw documents whose words are distributed like those of a target corpus.

A text's features are its words and pairs of neighbouring words, hashed by
CRC-32 into a fixed number of buckets.  A bucket's gain is the logarithm of
how much more often the target uses it than the corpus; a document's weight is
the mean gain of its features.  Weight plus Gumbel noise ranks the documents,
so drawing the highest ranks is sampling without replacement in proportion to
the weights.

Most features of a corpus are few words that occur over and over.  Tasks
receive the CRC states of the frequent words and the buckets of the frequent
pairs; any other feature is hashed where it occurs, a pair from its first
word's state onwards.  Both ways give the same bucket, so what counts as
frequent decides the speed, never the totals.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators import checkpointed

BUCKETS = 10_000
# A feature is frequent if there is at least one of it to so many words, so there are at most twice as many.
FREQUENT = 1 << 16
STRETCH = 1 << 18

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, ASCII letters in lower case, and characters beyond ASCII, as UTF-8."""
    return _WORD.findall((text or b"").translate(_LOWER))


class WordStates(dict):
    """CRC-32 state after each word: looked up if frequent, else worked out."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Bucket of each pair of words: looked up if frequent, else continued from the first word's state."""

    def __init__(self, states: WordStates):
        super().__init__()
        self.states = states

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % BUCKETS

    def __reduce__(self):
        return PairBuckets, (self.states,), None, None, iter(self.items())


def head_vocabulary(frequent: Iterable[tuple[bytes, bytes | None]]) -> PairBuckets:
    """States and buckets of frequent words and pairs; a word's second part is None."""
    states = WordStates()
    pairs = PairBuckets(states)
    for word, following in frequent:
        if following is None:
            states[word] = crc32(word)
        else:
            pairs[word, following] = crc32(word + b" " + following) % BUCKETS
    return pairs


def feature_buckets(words: list[bytes], pairs: PairBuckets) -> np.ndarray:
    """Bucket of every word and every pair of neighbours, repeats included."""
    single = np.fromiter(map(pairs.states.__getitem__, words), np.int64, len(words)) % BUCKETS
    double = map(pairs.__getitem__, zip(words, islice(words, 1, None)))
    return np.concatenate([single, np.fromiter(double, np.int64, max(len(words) - 1, 0))])


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.col(text_col).cast("string").cast("binary").alias("text"))


def _frequent(counts: Counter, words: int) -> list[tuple]:
    return [(x, n) for x, n in counts.items() if n > 1 and n * FREQUENT >= words]


def frequent_features(texts: DataFrame) -> list[tuple[bytes, bytes | None]]:
    """The frequent words and pairs of all texts.

    Each stretch of words reports only what is frequent in it, and its length.
    A feature that is frequent in the whole corpus is so in some stretch, and
    what a task holds or sends doesn't grow with the number of different words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            found = [(None, None, seen)] + [(w, None, n) for w, n in _frequent(single, seen)]
            found += [(*p, n) for p, n in _frequent(double, seen)]
            kinds = pa.binary(), pa.binary(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["word", "following", "n"])

        single, double, seen = Counter(), Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text.as_py())
                single.update(words)
                double.update(zip(words, islice(words, 1, None)))
                seen += len(words)
                if seen >= STRETCH:
                    yield told()
                    single, double, seen = Counter(), Counter(), 0
        yield told()

    found = checkpointed(texts.mapInArrow(count, "word binary, following binary, n long")
                         .groupBy("word", "following").agg(F.sum("n").alias("n")), "features")
    words = found.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    top = found.where("word IS NOT NULL").where(F.col("n") >= words / FREQUENT)
    return [(bytes(r.word), None if r.following is None else bytes(r.following)) for r in top.collect()]


def bucket_totals(texts: DataFrame, head) -> list[int]:
    """How many features of all texts fall into each bucket; ``head`` is a broadcast vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(words_of(text.as_py()), head.value), minlength=BUCKETS)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])

    totals = [0] * BUCKETS
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandfold log-ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    in_corpus, in_target = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus, target)]


def _weighed(docs: DataFrame, target: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of each document."""
    texts = _texts(docs, text_col)
    head = docs.sparkSession.sparkContext.broadcast(head_vocabulary(frequent_features(texts)))
    gains = np.array(bucket_gains(bucket_totals(texts, head), bucket_totals(_texts(target, text_col), head)), np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for text in batch["text"]:
                own = words_of(text.as_py())
                found = feature_buckets(own, head.value)
                words.append(len(own))
                features.append(len(found))
                weights.append(int(gains[found].sum()) // max(len(found), 1))
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, pa.int64()) for c in (words, features, weights))],
                                             ["id", "n_words", "n_features", "weight"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return source.mapInArrow(
        weigh, f"id {source.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def _placed(rows: DataFrame, *order) -> tuple[DataFrame, int]:
    """``rows`` with ``rank``, their place from 1 in a total order, and their number.

    Rows are sorted by ranges, one for each task, and a range starts where
    those before it end; no task sees all rows.
    """
    rows = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", 33)
    ends = F.sum("n").over(Window.orderBy("part"))
    starts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select("part", (ends - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", rank)
            .drop("part", "place", "before"), rows.count())


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id", text_col: str = "text",
              min_words: int = 20, seed: int = 7) -> DataFrame:
    """``id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    The highest scores are drawn until they are ``percent`` of the documents
    that have at least ``min_words`` words, rounded down; others have a null
    ``rank``.  Ties go to the smaller id.  The noise hashes the seed and the
    id, so reruns agree, and rows that share an id share their noise; a null
    id counts as an empty one and sorts first.  Null and empty texts have no
    features and weight 0.  Repeated rows are drawn one by one.  An empty
    target or corpus gives every bucket its smoothed share.  ``target``'s
    texts are in ``text_col``, too; other columns don't matter.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))
    scored = checkpointed(_weighed(docs, target, id_col, text_col).withColumn("score", F.col("weight") + noise), "scored")
    long_enough = F.col("n_words") >= min_words
    placed, count = _placed(scored.where(long_enough), F.desc("score"), "id", "n_features", "weight")
    placed = placed.withColumn("rank", F.when(F.col("rank") <= percent * count // 100, F.col("rank")))
    return placed.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id",
                    text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``draw_like`` draws.  Rows that share an id stay together if one is drawn."""
    ids = draw_like(docs, target, percent, id_col, text_col, **options).where("rank IS NOT NULL").select(F.col("id").alias("__id"))
    return docs.join(ids, docs[id_col].eqNullSafe(F.col("__id")), "left_semi")
