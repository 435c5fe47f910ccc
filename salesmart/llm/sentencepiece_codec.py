"""Encode texts with a SentencePiece BPE model, and decode them again.

Byte-pair encoding has a property that allows a linear scan: the last token
of a text's encoding is fixed for each prefix of the text.  An automaton
finds every piece that ends at a position.  Exactly one of them fits the last
token of the prefix before it, that is, the two stay apart when their joined
text is encoded.  It is the character itself if no longer piece fits, so only
longer ones are tried.  The table of last tokens, read backwards, gives the ids.
Fits are remembered per pair of tokens, encodings per word; texts are cut
into words where no piece reaches across.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, repeat
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words remembered lately in each Python worker, and the longest of them; pairs of tokens remembered.
# Together they hold a few dozen MB, however many different words a worker meets.
KNOWN_WORDS, KNOWN_LENGTH, KNOWN_PAIRS = 50_000, 48, 200_000
# Texts turned into one output batch hold about so many characters.
BATCH_CHARS = 2 << 20
# Above any number of pieces: two ids make one key.
_PAIR = 1 << 24


class PieceEncoder(dict):
    """Encoder of one model.

    As a dict it maps each word that follows a single space to its ids, and
    works out missing ones.  When it is full it starts anew, and words of the
    time before return from ``earlier`` as they are met again.  Pieces are kept with plain spaces in place of
    the model's "▁", which stands for a space in texts, too.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.of_byte = {int(library.id_to_piece(i)[1:-1], 16): i for i in every if library.is_byte(i)}
        self.text = {i: library.id_to_piece(i).replace("▁", " ") for i in every
                     if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        self.score = {piece: library.get_score(i) for i, piece in self.text.items()}
        self.id = {piece: i for i, piece in self.text.items()}
        self.raw = {i: piece.encode() for i, piece in self.text.items()} | {i: bytes([b]) for b, i in self.of_byte.items()}
        self._check()
        self.fits: dict[int, bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.inner: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            if len(piece) > 1 and piece.strip(" "):
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # Letters apart from the rest, if no piece joins the two.
        numerals = "".join(sorted({c for p in self.id for c in p if c.isnumeric() and not c.isalpha()}))
        letter = rf"[^\W\d_{numerals}]"
        apart = all(len({bool(re.match(letter, c)) for c in piece.lstrip(" ")}) < 2 for piece in self.id)
        self.parts = re.compile(rf"{letter}+|(?:(?!{letter}).)+" if apart else ".+", re.S).findall

    def _check(self) -> None:
        """Raise unless the model has the form this method relies on."""
        spaces = [s for p, s in self.score.items() if not p.strip(" ")]
        others = [s for p, s in self.score.items() if len(p) > 1 and p.strip(" ")]
        if (self.library.normalize(" a  ﬁＡ ") != "▁▁a▁▁ﬁＡ▁" or len(self.of_byte) != 256 or " " not in self.id
                or any(" " in p[1:] for p in self.id if p.strip(" "))
                or len(set(others)) < len(others) or max(spaces) >= min(others)):
            raise ValueError("not a BPE model with byte fallback, no normalisation and spaces only before words")

    def merged(self, text: str, down_to: int = 1) -> list[str]:
        """Pieces after joining neighbours, best score first and then leftmost, while more than ``down_to`` are left."""
        part, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        left = len(text)
        pair = lambda i, j: (-self.score[part[i] + part[j]], i, j, len(part[i] + part[j]))
        open_pairs = [pair(i, i + 1) for i in range(len(text) - 1) if part[i] + part[i + 1] in self.score]
        heapify(open_pairs)
        while open_pairs and left > down_to:
            _, i, j, size = heappop(open_pairs)
            if part[i] and part[j] and len(part[i]) + len(part[j]) == size:
                part[i], part[j] = part[i] + part[j], ""
                left -= 1
                after[i] = after[j]
                if after[j] < len(part):
                    before[after[j]] = i
                for a, b in ((before[i], i), (i, after[i])):
                    if a >= 0 and b < len(part) and part[a] + part[b] in self.score:
                        heappush(open_pairs, pair(a, b))
        return [p for p in part if p]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """What a piece of several characters is joined from last; None if its text is encoded otherwise."""
        if piece not in self.halves:
            parts = self.merged(piece, 2)
            self.halves[piece] = tuple(parts) if len(parts) == 2 else None
        return self.halves[piece]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart side by side; a left one of -1 stands for none.

        Goes back through the joins that made the two, latest first.  They
        would have become one if, at some time, the parts at the border
        could join before the join that was next.  Equal scores go from left
        to right.
        """
        a, b = self.text.get(left, ""), self.text[right]
        if len(b) > 1 and not self._halves(b):
            return False
        limit, first = -inf, False
        while a:
            joined = self.score.get(a + b, -inf)
            if joined > limit or first and joined == limit:
                return False
            made_a, made_b = (self.score[x] if len(x) > 1 else inf for x in (a, b))
            if made_a == made_b == inf:
                break
            if made_b <= made_a:
                limit, first, b = made_b, True, self._halves(b)[0]
            else:
                limit, first, a = made_a, False, self._halves(a)[1]
        return True

    def _scan(self, word: str) -> tuple[int, ...]:
        """Ids of a text with at most one space, which is in front."""
        # Each character is its own last token until a longer piece fits; -1 stands for one that no piece holds.
        last, fits, solved = [-1, *map(self.id.get, word, repeat(-1))], self.fits, -1
        for end, (token, length) in self.automaton.iter(word):
            if end != solved:
                left = last[end + 1 - length]
                pair = (left + 1) * _PAIR + token
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= KNOWN_PAIRS:
                        fits.clear()
                    fit = fits[pair] = self._fit(left, token)
                if fit:
                    last[end + 1], solved = token, end
        ids, at = [], len(word)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
                at -= len(self.text[last[at]])
            else:  # no piece holds this character
                at -= 1
                ids += [self.of_byte[b] for b in reversed(word[at].encode())]
        return tuple(ids[::-1])

    def _inner(self, part: str) -> tuple[int, ...]:
        """Ids of a part of a word that isn't its first."""
        ids = self.inner.get(part)
        if ids is None:
            ids = self._scan(part)
            if len(part) <= KNOWN_LENGTH:
                if len(self.inner) >= KNOWN_WORDS:
                    self.inner.clear()
                self.inner[part] = ids
        return ids

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.earlier.get(word)
        if ids is None:
            first, *others = (word,) if word.isalpha() else self.parts(word)
            ids = sum(map(self._inner, others), self[first]) if others else self._scan(" " + word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _after_spaces(self, spaces: int, word: str) -> tuple[int, ...]:
        """Ids of a run of spaces and the word behind it, which may be empty.

        Spaces join each other last, and with a space that the word left alone.
        """
        ids = self[word] if word else ()
        alone = bool(ids) and ids[0] == self.id[" "]
        return tuple(self.id[p] for p in self.merged(" " * (spaces - bool(word) + alone))) + ids[alone:]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without begin or end ids."""
        if not text:
            return []
        text = text.replace("▁", " ")
        if "  " not in text and text[0] != " " != text[-1]:
            return list(chain.from_iterable(map(self.__getitem__, text.split(" "))))
        return list(chain.from_iterable(self._after_spaces(len(spaces), word) if len(spaces) > 1 or not word else self[word]
                                        for spaces, word in re.findall("( +)([^ ]*)", " " + text)))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, as the library gives it."""
        try:
            text = b"".join(map(self.raw.__getitem__, ids)).decode()
            return text[1:] if text[:1] == " " and ids[0] != self.of_byte[32] else text
        except (KeyError, UnicodeDecodeError):  # special tokens, or bytes that form no character
            return self.library.decode(ids)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``id`` and ``tokens`` of every whole text, and ``decoded`` if asked for.

    ``model_file`` is read where the job starts and sent along with it; by
    default it is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR``
    names.  Null and empty texts have no tokens; repeated rows are each
    encoded.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    _encoder(model)  # reports an unsuitable model before any task starts
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            row = 0
            while row < len(batch):
                first, tokens, texts, size = row, [], [], 0
                while row < len(batch) and size < BATCH_CHARS:
                    text = batch["text"][row].as_py()
                    ids = encoder.encode(text)
                    tokens.append(np.array(ids, np.int32))
                    if decode:
                        texts.append(encoder.decode(ids))
                    size += len(text)
                    row += 1
                ends = np.cumsum([0, *map(len, tokens)])
                columns = [batch["id"].slice(first, row - first),
                           pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens)))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.string())] * decode,
                                                 ["id", "tokens", "decoded"][:2 + decode])

    return source.mapInArrow(encode, f"id {source.schema['id'].dataType.simpleString()}, tokens array<int>"
                             + ", decoded string" * decode)
