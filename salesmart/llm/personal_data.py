"""Find personal data in texts by weak supervision.

Strict patterns give the certain spans: e-mail addresses, IP addresses,
payment cards and phone numbers.  Around them lie doubtful ones: numbers and
addresses written another way, beside version numbers, years and prices.
Three labelers vote on every candidate -- its pattern, lists of known
prefixes and endings, and the words before it -- or abstain.
Expectation-maximisation over the counts of equal votes estimates how
reliable each labeler is without any labelled text, and its beliefs train a
classifier on the candidate's form, which decides on the doubtful spans.
Certain spans always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_arrays import text_slices

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # never tried again inside a run of digits
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Longest part before "@" looked at in one go.
_LOCAL_STEP = 64

# Doubtful spans: an address spelled out, and any other run of digits.
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]+"
                      r"(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"(?<![A-Za-z0-9=\"])\(?[0-9][0-9().\x20-]*[0-9](?![A-Za-z0-9\"])")
# Digits of such a run that no space or opening bracket divides.
_GROUP = re.compile(r"\(?[0-9](?:[0-9).-]*[0-9])?")

# Known beginnings and endings of each kind.
_KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|gov|info|de|fr|es|uk|it|nl)\Z", re.I),
    "ip": re.compile(r"(?:10|127|172|192|100|8)\."),
    "card": re.compile(r"(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "phone": re.compile(r"\+?\(?(?:1|7|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|00)"),
}
# Words before a span that speak for its kind, and words that speak for another number.
_CUES = {
    "email": re.compile(r"(?:e-?mail|contact|write to|correo|courriel)\W*\Z", re.I),
    "ip": re.compile(r"(?:\bip|address|host|server)\W*\Z", re.I),
    "card": re.compile(r"(?:card|visa|mastercard|amex|karte|carte|tarjeta)\W*(?:n\w*\W*)?\Z", re.I),
    "phone": re.compile(r"(?:phone|tel|call|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\W*\Z", re.I),
}
_OTHER_CUES = re.compile(r"(?:version|license|licence|section|page|chapter|isbn|no|nr|v|\$|€|£)\W*\Z", re.I)
_CUE_WIDTH = 40

# Bytes of which every span holds at least one.
_TELLING = np.zeros(256, bool)
_TELLING[np.frombuffer(b"0123456789@([", np.uint8)] = True


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every span that a strict pattern accepts, in order.

    Each kind's matches are the leftmost ones that don't overlap; a match
    that fails its check is dropped whole.
    """
    found = []
    if "@" in text:
        free = 0
        for domain in _DOMAIN.finditer(text):
            start = domain.start()
            while start > free:
                piece = _LOCAL_END.search(text, max(free, start - _LOCAL_STEP), start).start()
                if piece == start:
                    break
                start = piece
            if start < domain.start():
                found.append((start, 0, domain.end()))
                free = domain.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if 14 <= match.end() - match.start() and 14 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _split_numbers(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Cut a run of digits and signs between its groups into the numbers that it most likely holds.

    A number has the 10 to 19 digits of a phone or card.  A group that has
    ten by itself takes at most a country code before it.  The cut leaves the
    fewest digits over and makes the fewest numbers, longer ones first.
    """
    groups = [(m.start(), m.end(), len(_digits(m[0]))) for m in _GROUP.finditer(text, start, end)]
    if sum(count for *_, count in groups) < 10 or len(groups) < 2:
        return [(start, end)]
    best: list[tuple[int, int, int, int]] = [(0, 0, 0, 0)]  # from each group on, last one first: left over, numbers, -length, next
    for first in range(len(groups) - 1, -1, -1):
        total, choices = 0, []
        for last in range(first, len(groups)):
            count = groups[last][2]
            total += count
            if last > first and (total > 19 or groups[last - 1][2] >= 10
                                 or count >= 10 and (last > first + 1 or total - count > 3)):
                break
            fits = 10 <= total <= 19
            if fits or last == first:
                left, numbers, *_ = best[len(groups) - 1 - last]
                choices.append((left + (0 if fits else count), numbers + 1, -total, last + 1))
        best.append(min(choices))
    found, at = [], 0
    while at < len(groups):
        after = best[len(groups) - at][3]
        found.append((groups[at][0], groups[after - 1][1]))
        at = after
    return found


def doubtful_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates of each kind that no strict pattern accepts, from the gaps between certain spans."""
    found, free = [], 0
    spelled = re.search(r"[\[(](?:at|AT)[\])]", text)
    for stop, _, after in [*certain, (len(text), 0, len(text))]:
        if free < stop:
            others = [(m.start(), 0, m.end()) for m in _SPELLED.finditer(text, free, stop)] if spelled else []
            for run in _NUMBER.finditer(text, free, stop):
                others += [(start, -1, end) for start, end in _split_numbers(text, run.start(), run.end())]
            last = free
            for start, kind, end in sorted(others):
                if start < last:
                    continue
                if kind < 0:
                    piece, count = text[start:end], len(_digits(text[start:end]))
                    if count < 4:
                        continue
                    kind = 1 if re.fullmatch(r"[0-9]+(?:\.[0-9]+){3,}", piece) else 2 if count >= 14 else 3
                found.append((start, kind, end))
                last = end
        free = max(free, after)
    return found


def signs(text: str, span: tuple[int, int, int], certain: bool) -> tuple[int, ...]:
    """Votes of the three labelers (1 for, -1 against, 0 abstains), then the span's form.

    Every sign takes a few values, so the number of different rows is bounded.
    """
    start, kind, end = span
    name, piece, before = KINDS[kind], text[start:end], text[max(0, start - _CUE_WIDTH):start]
    count = len(_digits(piece))
    fits = {0: True, 1: piece.count(".") == 3, 2: 14 <= count <= 19, 3: 10 <= count <= 15}[kind]
    pattern = 1 if certain else 0 if fits else -1
    listed = 1 if _KNOWN[name].search(piece) and fits else -1 if not fits else 0
    context = 1 if _CUES[name].search(before) else -1 if _OTHER_CUES.search(before) else 0
    groups = len(re.findall("[0-9]+", piece))
    return (kind, pattern, listed, context, min(count, 20), min(groups, 6),
            int("(" in piece), int(piece.startswith("+")), int("." in piece), int("-" in piece))


def _form(rows: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: the kind, and within the kind its form and context, all as 0 or 1."""
    kind = np.eye(len(KINDS))[rows[:, 0]]
    count = np.eye(21)[rows[:, 4]]
    parts = [np.eye(7)[rows[:, 5]], rows[:, 6:10], (rows[:, 3:4] == 1), (rows[:, 3:4] == -1), (rows[:, 2:3] == 1)]
    return np.hstack([kind, (kind[:, :, None] * count[:, None, :]).reshape(len(rows), -1), *parts]).astype(float)


@dataclass(frozen=True)
class SpanModel:
    """The labelers' reliabilities, by kind, and the weights of the span classifier."""

    reliability: np.ndarray
    weights: np.ndarray

    def accepts(self, rows: np.ndarray) -> np.ndarray:
        return _form(rows) @ self.weights > 0


def fit_span_model(rows: np.ndarray, counts: np.ndarray, steps: int = 50) -> SpanModel:
    """Fit on different rows of ``signs`` and how often each was seen.

    A labeler's vote is right with a probability of its own for each kind;
    abstaining says nothing.  The first guess is that votes are mostly right.
    """
    right = np.full((len(KINDS), 3), 0.8)
    if not len(rows):
        return SpanModel(right, np.zeros(_form(np.zeros((1, 10), int)).shape[1]))
    votes, kind = rows[:, 1:4], rows[:, 0]
    share = np.full(len(KINDS), 0.5)
    for _ in range(steps):
        odds = np.log(right / (1 - right))
        belief = 1 / (1 + np.exp(-(np.log(share / (1 - share))[kind] + (votes * odds[kind]).sum(1))))
        for k in range(len(KINDS)):
            own, weight = belief[kind == k], counts[kind == k].astype(float)
            share[k] = np.clip((weight @ own + 1) / (weight.sum() + 2), 0.01, 0.99)
            for labeler in range(3):
                vote = votes[kind == k, labeler]
                agrees = np.where(vote > 0, own, 1 - own) * (vote != 0)
                right[k, labeler] = np.clip((weight @ agrees + 8) / (weight @ (vote != 0) + 10), 0.55, 0.99)
    inputs = _form(rows)
    weights, scale = np.zeros(inputs.shape[1]), np.minimum(counts, 1000) / np.minimum(counts, 1000).sum()
    for _ in range(25):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (scale * (belief - p)) - 1e-4 * weights
        curve = (inputs * (scale * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ inputs + 1e-4 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return SpanModel(right, weights)


def _rows_to_read(column: pa.Array) -> np.ndarray:
    """Rows whose text holds a digit, an "@" or an opening bracket; no span is possible in others."""
    found = [np.zeros(0, bool)]
    for texts in text_slices(column):
        found.append(texts.per_row(_TELLING[texts.data]) > 0)
    return np.flatnonzero(np.concatenate(found))


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Collect votes over all documents and fit the model.

    Only the counts of equal rows leave the tasks; there are at most a few
    thousand different rows, whatever the corpus.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[int, ...], int] = {}
            for row in _rows_to_read(batch.column(0)):
                text = batch.column(0)[int(row)].as_py()
                certain = certain_spans(text)
                for spans, sure in ((certain, True), (doubtful_spans(text, certain), False)):
                    for span in spans:
                        key = signs(text, span, sure)
                        seen[key] = seen.get(key, 0) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(k) for k in seen], pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())],
                ["signs", "n"])

    counts = (docs.select(F.col(text_col).cast("string")).mapInArrow(vote, "signs array<int>, n long")
              .groupBy("signs").agg(F.sum("n").alias("n")).orderBy("signs").collect())
    return fit_span_model(np.array([r["signs"] for r in counts], int).reshape(-1, 10),
                          np.array([r["n"] for r in counts], float))


def personal_spans(text: str, model: SpanModel) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Certain spans, and all spans with those that the classifier accepts, both in order."""
    certain = certain_spans(text)
    doubtful = doubtful_spans(text, certain)
    if not doubtful:
        return certain, certain
    accepted = model.accepts(np.array([signs(text, span, False) for span in doubtful]))
    return certain, sorted(certain + [span for span, yes in zip(doubtful, accepted) if yes])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``certain`` and ``spans`` of every document, each span with its kind, start and end.

    Positions count characters, the end is exclusive.  Null and empty texts
    have no spans; repeated rows are each reported.
    """
    model = learn_spans(docs, text_col)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = lambda spans: [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]
        for batch in batches:
            certain, spans = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for row in _rows_to_read(batch["text"]):
                certain[row], spans[row] = map(told, personal_spans(batch["text"][int(row)].as_py(), model))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(certain, span), pa.array(spans, span)],
                                             ["id", "certain", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    return source.mapInArrow(
        find, f"id {source.schema['id'].dataType.simpleString()}, certain {kind}, spans {kind}")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; all else is unchanged.

    Overlapping spans become one mask, named for the first.
    """
    model = learn_spans(docs, text_col)
    at = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = _rows_to_read(batch.column(at)), None
            for row in rows:
                text = batch.column(at)[int(row)].as_py()
                _, spans = personal_spans(text, model)
                if spans:
                    parts, last = [], 0
                    for start, kind, end in spans:
                        if start >= last:
                            parts += [text[last:start], f"<{KINDS[kind]}>"]
                        last = max(last, end)
                    texts = texts or batch.column(at).to_pylist()
                    texts[row] = "".join([*parts, text[last:]])
            if texts:
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type))
            yield batch

    return docs.mapInArrow(mask, docs.schema)
