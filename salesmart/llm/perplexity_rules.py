"""Quality rules: repetition and length counts, and bands of n-gram perplexity by language.

Every language has a model of its own: all five-grams of its texts' UTF-8
bytes, nothing folded or left out, with modified Kneser-Ney smoothing.  It
grows with the corpus, so Spark keeps it as a table of hashed parts, and each
task looks up its batch's five-grams in one part after another.

Texts full of capitals or signs teach the model nothing.  The others are dealt
into two halves by their content, and each half is scored by the model of the
other: no text is judged by what it or its copies taught.

A document is rejected if its perplexity lies outside the band of its
language: odd spelling, shouting or noise lie above, mechanical text below.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_arrays import Spans, Texts, repeats, text_slices, window_hashes
from salesmart.llm.token_files import open_store
from salesmart.operators import checkpointed

ORDER, PARTS = 5, 64
# A five-gram's code: 22 bits for the language, then its bytes, the last one lowest.
LANGUAGE_BITS, BYTES = 22, 8 * ORDER
_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True


def language_codes(langs: pa.Array) -> np.ndarray:
    """A number for each row's language; null is a language too."""
    found = langs.dictionary_encode(null_encoding="encode")
    codes = [0 if lang is None else 1 + zlib.crc32(lang.encode()) % ((1 << LANGUAGE_BITS) - 1)
             for lang in found.dictionary.to_pylist()]
    return np.array(codes, np.int64)[np.asarray(found.indices)]


def ngram_codes(texts: Texts, languages: np.ndarray) -> np.ndarray:
    """For each byte, the code of the five-gram that ends there; zeros stand for what is before a text."""
    own = texts.data.astype(np.int64)
    codes = own + np.repeat(languages << BYTES, np.diff(texts.offsets))
    starts, ends = texts.offsets[:-1], texts.offsets[1:]
    for back in range(1, ORDER):
        before = np.zeros_like(own)
        before[back:] = own[:-back]
        for step in range(back):  # the row's first bytes have nothing so far before them
            before[(starts + step)[starts + step < ends]] = 0
        codes += before << (8 * back)
    return codes


def halves(texts: Texts) -> np.ndarray:
    """The half, 0 or 1, that each text belongs to; equal texts share one."""
    rows = np.flatnonzero(np.diff(texts.offsets))
    found = np.zeros(len(texts), np.int64)
    found[rows] = Spans(texts, texts.offsets[rows], texts.offsets[rows + 1], rows).hashes() >> np.uint64(63)
    return found


def teaches(texts: Texts) -> np.ndarray:
    """Whether each text is plain enough to learn from: few symbols, and not mostly capitals."""
    size = np.diff(texts.offsets)
    return (100 * texts.per_row(_SYMBOL[texts.data]) <= size) & (5 * texts.per_row(_CAPITAL[texts.data]) <= size)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``code`` of every five-gram in ``lang, text``, and how often the plain texts of each half hold it: ``n0, n1``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, parts = language_codes(batch["lang"]), []
            for texts in text_slices(batch["text"]):
                codes = ngram_codes(texts, languages[texts.first_row:texts.first_row + len(texts)])
                group = np.repeat(np.where(teaches(texts), halves(texts), 2), np.diff(texts.offsets))
                for half in range(3):
                    found, n = np.unique(codes[group == half], return_counts=True)
                    parts.append((found, n * (half == 0), n * (half == 1)))
            if parts:
                codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                sums = (np.bincount(where, np.concatenate([p[k] for p in parts]), len(codes)) for k in (1, 2))
                yield pa.RecordBatch.from_arrays([pa.array(codes), *(pa.array(s.astype(np.int64)) for s in sums)],
                                                 ["code", "n0", "n1"])

    return (docs.mapInArrow(count, "code long, n0 long, n1 long")
            .groupBy("code").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def _shorter(codes: np.ndarray, order: int) -> np.ndarray:
    """Codes without the first of their ``order`` bytes."""
    return codes & ~np.int64(255 << 8 * (order - 1))


def _smoothed(codes: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney probabilities of n-grams of one order, ``lower`` being those of the next shorter ones.

    The discounts for counts of 1, 2 and more follow from how many of these
    n-grams occur one to four times.
    """
    n = [max(int((counts == k).sum()), 1) for k in range(1, 5)]
    base = n[0] / (n[0] + 2 * n[1])
    discount = np.clip([0.0, *(k - (k + 1) * base * n[k] / n[k - 1] for k in range(1, 4))],
                       [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])
    taken = discount[np.minimum(counts, 3).astype(np.int64)]
    _, context = np.unique(codes >> 8, return_inverse=True)
    total, free = np.bincount(context, counts)[context], np.bincount(context, taken)[context]
    return np.where(total > 0, (counts - taken + free * lower) / np.maximum(total, 1), lower)


def probabilities(codes: np.ndarray, counts: np.ndarray, order: int, known: int,
                  table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Probability of each n-gram's last byte after the others.

    ``table`` holds the codes and probabilities of all n-grams of order ``known``.
    Shorter n-grams count in how many ways they can be continued to the left.
    """
    if order == known:
        return table[1][np.searchsorted(table[0], codes)]
    shorter, where = np.unique(_shorter(codes, order), return_inverse=True)
    lower = probabilities(shorter, np.bincount(where, counts > 0), order - 1, known, table)
    return _smoothed(codes, counts, lower[where])


def language_models(docs: DataFrame) -> DataFrame:
    """``code`` of every five-gram in ``lang, text``, and its ``bits`` by the other half's model: ``bits0, bits1``.

    All n-grams with the same two bytes before the last lie in one part, which
    is enough to smooth orders three to five there.  Pairs of bytes, at most
    65,536 for a language, are smoothed first.
    """
    counts = checkpointed(count_ngrams(docs), "ngram-counts")
    shortened = F.col("code").bitwiseAND(F.lit(~(0xFFFF << 24)))
    seen = [F.max((F.col(n) > 0).cast("long")).alias(n) for n in ("n0", "n1")]
    pairs = (counts.groupBy(shortened.alias("code")).agg(*seen)
             .groupBy(F.col("code").bitwiseAND(F.lit(~(0xFF << 16))).alias("code"))
             .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow().sort_by("code"))
    codes = np.asarray(pairs["code"])
    singles = np.unique(_shorter(codes, 2))
    languages = np.unique(_shorter(singles, 1))
    nothing = languages, np.full(len(languages), 1 / 256)
    tables = [(codes, probabilities(codes, np.asarray(pairs[n]), 2, 0, nothing)) for n in ("n0", "n1")]

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            part = pa.Table.from_batches(batches).sort_by("code")
            found = np.asarray(part["code"])
            bits = [-np.log2(np.maximum(probabilities(found, np.asarray(part[n]), ORDER, 2, table), 1e-9))
                    for n, table in zip(("n1", "n0"), reversed(tables))]
            yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(b.astype(np.float32)) for b in bits)],
                                             ["code", "bits0", "bits1"])

    context = F.shiftright("code", 8).bitwiseAND(F.lit(~(0xFFFF << 16)))
    return checkpointed(counts.repartition(PARTS, context).mapInArrow(smooth, "code long, bits0 float, bits1 float"),
                        "language-models")


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    words, lines = texts.words(), texts.lines()
    hashes = words.hashes()
    windows, first = window_hashes(words, hashes, 3)
    _, again = repeats(words.row[first], windows)
    marked = np.zeros(len(words), bool)
    for step in range(3):
        marked[first[again] + step] = True
    # A line without a word doesn't count, but one with a word is compared as it is.
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    copied, _ = repeats(lines.row[has_word], lines.hashes()[has_word])
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
    return {
        "n_words": words.counts(),
        "word_chars": np.bincount(words.row, characters[words.end] - characters[words.start], len(texts)).astype(np.int64),
        "n_symbols": texts.per_row(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(lines.row[has_word][copied], minlength=len(texts)),
        "n_repeat_words": np.bincount(words.row[marked], minlength=len(texts)),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def look_up(codes: np.ndarray, model: list[str]) -> np.ndarray:
    """``bits0`` and ``bits1`` of sorted five-grams, from the model's files, which are read a piece at a time."""
    bits = np.zeros((2, len(codes)), np.float32)
    for path in model:
        store, name = open_store(path)
        with store.open_input_file(name) as file:
            for part in pq.ParquetFile(file).iter_batches(1 << 20):
                found = np.asarray(part["code"])
                at = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
                hit = codes[at] == found
                for half in range(2):
                    bits[half, at[hit]] = np.asarray(part[f"bits{half}"])[hit]
    return bits


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id``, ``lang``, ``COUNTS``, ``n_bytes`` and ``bits``, the mean bits a byte, of every document."""
    source = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                         F.col(text_col).cast("string").alias("text"))
    model = [unquote(path) for path in language_models(source.select("lang", "text")).inputFiles()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = language_codes(batch["lang"])
            slices = [(texts, *np.unique(ngram_codes(texts, languages[texts.first_row:texts.first_row + len(texts)]),
                                         return_inverse=True)) for texts in text_slices(batch["text"])]
            slices = [(texts, codes, where.astype(np.int32)) for texts, codes, where in slices]
            known = np.unique(np.concatenate([np.zeros(0, np.int64), *(codes for _, codes, _ in slices)]))
            bits_of = look_up(known, model) if len(known) else np.zeros((2, 0), np.float32)
            for texts, codes, where in slices:
                size, half = np.diff(texts.offsets), halves(texts)
                own = bits_of[:, np.searchsorted(known, codes)]
                total = np.concatenate([[0.0], np.cumsum(own[np.repeat(half, size), where], dtype=np.float64)])
                bits = (total[texts.offsets[1:]] - total[texts.offsets[:-1]]) / np.maximum(size, 1)
                counts = text_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(texts.first_row, len(texts)), batch["lang"].slice(texts.first_row, len(texts)),
                     *(pa.array(counts[name]) for name in COUNTS), pa.array(size), pa.array(bits)],
                    ["id", "lang", *COUNTS, "n_bytes", "bits"])

    return source.mapInArrow(
        measure, f"id {source.schema['id'].dataType.simpleString()}, lang string, "
        + ", ".join(f"{name} long" for name in COUNTS) + ", n_bytes long, bits double")


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        least_words: int = 50, most_repeated: float = 0.5, band: float = 6.0) -> DataFrame:
    """Each document's counts, ``perplexity``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``least_words`` words, or of
    which more than ``most_repeated`` lie in repeated three-word windows.
    The others are kept if their bits a byte lie within ``band`` standard
    deviations of their language's median.  Quartiles give the deviation, so
    bad documents hardly move it, and it grows for texts shorter than usual,
    whose mean is less certain.  Null languages form one language.  Null and
    empty texts have no words and a perplexity of 1; repeated rows are each
    judged.
    """
    found = checkpointed(measured(docs, id_col, text_col, lang_col), "text-measures")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    cuts = F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000)
    bands = checkpointed(
        found.where(~failed).groupBy(F.col("lang").alias("of_lang"))
        .agg(cuts.alias("cuts"), F.percentile_approx("n_bytes", 0.5).alias("usual")), "perplexity-bands")
    # Normal values have quartiles 1.349 standard deviations apart; at least a hundredth of a bit counts.
    width = (F.lit(band) * F.greatest((F.col("cuts")[2] - F.col("cuts")[0]) / 1.349, F.lit(0.01))
             * F.sqrt(F.greatest(F.col("usual") / F.col("n_bytes"), F.lit(1.0))))
    inside = F.abs(F.col("bits") - F.col("cuts")[1]) <= width
    return (found.join(bands, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .select("id", "lang", *COUNTS, F.pow(F.lit(2.0), "bits").alias("perplexity"),
                    failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept")))
