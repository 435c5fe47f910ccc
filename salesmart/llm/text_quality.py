"""A quality classifier: an additive model over text measures, with pairwise interactions.

Each document is reduced to a dozen measures of its whole text.  The model
adds one value per measure, and one per pair of measures for the strongest
pairs, each read from a small lookup table by the measure's bin.  The tables
are learned by cyclic boosting: in every round each measure in turn fits a
shallow tree to the current residuals and adds it, slightly, to its table,
so no measure can take over what another explains as well.  The pairs follow
the same way, on what the single measures leave over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_arrays import Texts, repeats, text_slices
from salesmart.operators import checkpointed

MEASURES = (
    "log_words", "word_length", "upper_share", "digit_share", "mark_share", "symbol_share", "shouted_words",
    "marked_words", "doubled_words", "repeated_words", "repeated_lines", "line_words", "bar_share", "other_share",
)

# Most labelled rows the model is fitted on, and how it is fitted.
FIT_ROWS = 40_000
BINS, ROUNDS, RATE, PAIRS, PAIR_BINS, SMOOTHING = 32, 300, 0.1, 6, 8, 5.0


def _table(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[np.frombuffer(characters, np.uint8)] = True
    return found


_UPPER, _DIGIT = _table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table(b"0123456789")
_MARK, _SYMBOL, _BAR = _table(b".,;:!?"), _table(b"#*$%&<>@=+~^\\{}[]_/"), _table(b"|")
_LETTER = _table(b"abcdefghijklmnopqrstuvwxyz") | _UPPER | (np.arange(256) >= 128)


def text_measures(texts: Texts) -> np.ndarray:
    """One row of ``MEASURES`` for each text.  A text without words has zeros."""
    data, words, lines = texts.data, texts.words(), texts.lines()
    n_words, n_lines = np.maximum(words.counts(), 1), np.maximum(lines.counts(), 1)
    size = np.maximum(texts.per_row(_LETTER[data]) + texts.per_row(_DIGIT[data]), 1)
    n_chars = np.maximum(np.diff(texts.offsets), 1)

    def words_with(marks: np.ndarray, least: int) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.bincount(words.row[total[words.end] - total[words.start] >= least], minlength=len(texts))

    hashes = words.hashes()
    doubled = words.row[1:][(hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])]
    earlier_word, _ = repeats(words.row, hashes)
    earlier_line, _ = repeats(lines.row, lines.hashes())
    count = lambda rows: np.bincount(rows, minlength=len(texts))
    return np.column_stack([
        np.log1p(words.counts()), texts.per_row(_LETTER[data]) / n_words, texts.per_row(_UPPER[data]) / size,
        texts.per_row(_DIGIT[data]) / size, texts.per_row(_MARK[data]) / n_words,
        texts.per_row(_SYMBOL[data]) / n_words, words_with(_UPPER[data], 2) / n_words,
        words_with(_SYMBOL[data], 1) / n_words, count(doubled) / n_words, count(words.row[earlier_word]) / n_words,
        count(lines.row[earlier_line]) / n_lines, words.counts() / n_lines, texts.per_row(_BAR[data]) / n_words,
        texts.per_row(data >= 128) / n_chars,
    ]).astype(np.float32)


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and value tables of each measure, and of the pairs of measures."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row."""
        total = np.full(len(measures), self.start)
        for column, edges, table in zip(measures.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        coarse = [np.searchsorted(edges, column, side="right") for column, edges in zip(measures.T, self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Cuts that share the rows out evenly; a value that fills many bins gets one."""
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]).astype(np.float32))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Best step function over ordered bins with at most ``2 ** depth`` steps, as a value per bin."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + SMOOTHING) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SMOOTHING)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + SMOOTHING) + 1e-9:
            return np.concatenate([_shallow_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _shallow_tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(g), g[-1] / (w[-1] + SMOOTHING))


def fit_additive_model(measures: np.ndarray, good: np.ndarray, pairs: int = PAIRS) -> AdditiveModel:
    """Learn the tables from labelled rows.  Without rows of both labels the score is constant."""
    width = measures.shape[1]
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    if not len(good) or good.min() == good.max():
        none = [np.zeros(0, np.float32)] * width
        return AdditiveModel(start, none, [np.zeros(1)] * width, [], none, [])
    edges = [_edges(column, BINS) for column in measures.T]
    bins = [np.searchsorted(e, column, side="right") for e, column in zip(edges, measures.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(good), start)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(ROUNDS):
        for own, table in zip(bins, tables):
            gradient, weight = residuals()
            step = RATE * _shallow_tree(np.bincount(own, gradient, len(table)), np.bincount(own, weight, len(table)))
            table += step
            total += step[own]

    pair_edges = [_edges(column, PAIR_BINS) for column in measures.T]
    coarse = [np.searchsorted(e, column, side="right") for e, column in zip(pair_edges, measures.T)]

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[int, int]]:
        shape = (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        own, (gradient, weight) = coarse[a] * shape[1] + coarse[b], residuals()
        return own, np.bincount(own, gradient, shape[0] * shape[1]), np.bincount(own, weight, shape[0] * shape[1]), shape

    def gain(pair: tuple[int, int]) -> float:
        _, gradient, weight, _ = cells(*pair)
        return float((gradient ** 2 / (weight + SMOOTHING)).sum())

    every = [(a, b) for a in range(width) for b in range(a + 1, width)]
    chosen = sorted(every, key=gain, reverse=True)[:pairs]
    pair_tables = [np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)) for a, b in chosen]
    for _ in range(ROUNDS // 5):
        for pair, table in zip(chosen, pair_tables):
            own, gradient, weight, shape = cells(*pair)
            step = RATE * gradient / (weight + SMOOTHING)
            table += step.reshape(shape)
            total += step[own]
    return AdditiveModel(start, edges, tables, chosen, pair_edges, pair_tables)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``measures`` of every document.  Null and empty texts measure zero."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                found = text_measures(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(MEASURES), pa.int32()),
                                                 pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.first_row, len(texts)), lists],
                                                 ["id", "measures"])

    return source.mapInArrow(measure, f"id {source.schema['id'].dataType.simpleString()}, measures array<float>")


def labelled_sample(labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                    fit_rows: int = FIT_ROWS, seed: int = 5) -> DataFrame:
    """At most ``fit_rows`` labels, picked by a hash of their id: ``of`` and ``good``.

    Rows without a label or an id don't count.
    """
    labelled = labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("double").alias("good")).dropna()
    return labelled.orderBy(F.xxhash64(F.lit(seed), "of"), "of", "good").limit(fit_rows)


def learn_quality(found: DataFrame, sample: DataFrame) -> AdditiveModel:
    """Fit the model on the documents of a bounded sample; ``found`` comes from ``measured``."""
    rows = found.join(F.broadcast(sample), F.col("id") == F.col("of")).select("measures", "good").toArrow()
    values = np.asarray(rows["measures"].combine_chunks().flatten(), np.float32).reshape(-1, len(MEASURES))
    good = np.asarray(rows["good"], float)
    order = np.lexsort((good, *values.T))  # the same model in whatever order the rows come
    return fit_additive_model(values[order], good[order])


def scored(found: DataFrame, model: AdditiveModel) -> DataFrame:
    """``id`` and ``score``, the probability of good quality, of every measured document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch["measures"].flatten(), np.float32).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(values))], ["id", "score"])

    return found.mapInArrow(score, f"id {found.schema['id'].dataType.simpleString()}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Learn from the labelled documents and score all of them: ``id`` and ``score``.

    Texts are read once; their measures are stored and serve both steps.
    Repeated rows are scored alike, an empty text like any other, and an
    empty table gives an empty result.
    """
    found = checkpointed(measured(docs, id_col, text_col), "text-measures")
    return scored(found, learn_quality(found, labelled_sample(labels, label_col, id_col)))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, unchanged."""
    sample = labelled_sample(labels, label_col, id_col)
    known = docs.join(F.broadcast(sample.select("of").distinct()), docs[id_col] == F.col("of"), "left_semi")
    model = learn_quality(measured(known, id_col, text_col), sample)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(text_measures(texts)) >= least for texts in text_slices(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate(good) if good else [], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
