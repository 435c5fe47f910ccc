"""Text operators against plain Python on small rows, odd ones included.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from salesmart.llm import mixing, near_duplicates, perplexity_rules, personal_data, sentencepiece_codec, text_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int, row string, key string, id int"


def _docs(spark, texts, first=0):
    """Documents with further columns, whose names operators use themselves."""
    rows = [(i + first, text, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, "x", "y", 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    words = ["sun", "Mond", "été", "río", "x1", "--", "THE", "a,b", "été.", "日本"]
    many = [" ".join(r.choice(words) for _ in range(r.randint(1, 90))) for _ in range(60)]
    return [None, "", " \t\n", "one", "same text", "same text", "a\nb\na\n\n a\nb", "word " * 3000, *many, many[0]]


def test_mix_reaches_targets_and_repeats_rows(spark):
    r = random.Random(1)
    docs = _docs(spark, [" ".join(["w"] * r.randint(1, 9)) for _ in range(4000)] + [None, ""])
    found = mixing.mixed_copies(docs).toPandas()
    assert len(found) == 4002 and (found.copies <= 3).all()
    total = found["size"].sum()
    by = found.groupby("source", dropna=False).apply(
        lambda g: (g["size"].sum(), g.target.iloc[0], (g["size"] * g.copies).sum()), include_groups=False)
    weights = dict(zip(["s0", "s1", "s2", "s3", None], [1, 2, 3, 1, 2]))
    for source, (size, target, taken) in by.items():
        share = total * weights[source if isinstance(source, str) else None] / 9
        assert target == pytest.approx(min(share, 3 * size)) and abs(taken / target - 1) < 0.1
    again = mixing.mixed_copies(docs).toPandas()
    assert sorted(zip(again.id, again.copies)) == sorted(zip(found.id, found.copies))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = Counter(row.doc_id for row in mixed.select("doc_id").collect())
    assert counts == Counter(dict(zip(found.id, found.copies)))  - Counter()


def test_excess_over_the_limit_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 10), ("c", 980)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 100.0), ("c", 9.0)], "source string, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sizes, weights).collect()}
    assert found == pytest.approx({"a": 30, "b": 30, "c": 940})


def test_codec_equals_the_library(spark, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = sentencepiece_codec.encode_texts(_docs(spark, texts), model, decode=True).collect()
    for row in found:
        ids = library.encode(texts[row.id] or "")
        assert row.tokens == ids and row.decoded == library.decode(ids)
    r = random.Random(2)
    with open(model, "rb") as file:
        encoder = sentencepiece_codec.PieceEncoder(file.read())
    signs = "      \n\tabeiothnrs" * 2 + "é½.,()'\"*|#01▁_日한́\U0001F600\x00<s>;=\xa0"
    for _ in range(3000):
        text = "".join(r.choice(signs) for _ in range(r.randint(0, 30))).replace("a", " " * r.randint(1, 30))
        assert encoder.encode(text) == library.encode(text)
        ids = [r.randrange(32000) if r.random() < 0.5 else r.randrange(260) for _ in range(4)]
        assert encoder.decode(ids) == library.decode(ids)


def test_codec_tries_only_pieces_longer_than_a_character():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = sentencepiece_codec.PieceEncoder(file.read())
    text = "the nation xqzj été, 日本 12"
    assert encoder.encode(text) == encoder.library.encode(text)
    assert encoder.fits and all(len(encoder.text[pair % sentencepiece_codec._PAIR]) > 1 for pair in encoder.fits)


def test_near_duplicates_equal_brute_force(spark, texts):
    r = random.Random(3)
    base = [" ".join(f"w{r.randrange(900)}" for _ in range(80)) for _ in range(6)]
    near = []
    for text in base:
        for _ in range(r.randint(2, 9)):
            words = text.split()
            words[r.randrange(80)] = "new"
            near.append(" ".join(words[:r.randint(74, 80)]))
    every = texts + base + near
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := WORD.findall(t or "")) else set() for t in every]
    links = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) / len(a | b) >= 0.8] for i, a in enumerate(sets)]
    root = list(range(len(every)))
    for _ in every:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(every))]
    found = {row.id: row for row in near_duplicates.near_duplicates(_docs(spark, every)).collect()}
    assert len(found) == len(every)
    assert [found[i].n_links for i in range(len(every))] == [len(x) for x in links]
    assert [found[i].class_id for i in range(len(every))] == root
    kept = near_duplicates.distinct_documents(_docs(spark, every))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*root})


def test_one_row_stays_of_each_class_whatever_the_ids(spark):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, first), (1, first), (None, second), (None, second), (5, third), (7, third + " end"), (7, fourth), (None, fourth),
            (9, None), (9, None)]
    kept = near_duplicates.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (None, second), (5, third), (7, fourth), (9, None), (9, None)])


def test_blocks_of_a_large_group_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = [f"w{i}" for i in range(60)]
    every = [" ".join([*words, *(["end"] * (i % 3)), str(i)]) for i in range(30)]
    found = near_duplicates.near_duplicates(_docs(spark, every)).collect()
    assert {r.class_id for r in found} == {0} and {r.n_links for r in found} == {29}


PRIVATE = [
    "mail a.b+c@x-y.example.com or @no.com, d@e", "a@b.c_x@d.e f@g.h.i@j.k", "ip 10.0.0.1 not 10.0.0.256 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999 or +12", "é 日本 x@y.zz", "000.1.2.3 +49.30.1234567890",
    "version 3.2.1 of 2024, page 12", None, "", "9" * 5000, "@" * 300, "+1" * 400,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _expected(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                yield m.start(), list(PATTERNS).index(kind), m.end()


def test_certain_spans_equal_the_patterns(spark):
    r = random.Random(5)
    made = ["".join(r.choice("ab1.@+- ()4%_é") for _ in range(60)) for _ in range(3000)]
    for text in [*filter(None, PRIVATE), *made]:
        assert personal_data.certain_spans(text) == sorted(_expected(text)), text
    found = {row.id: row for row in personal_data.find_personal_data(_docs(spark, PRIVATE)).collect()}
    for i, text in enumerate(PRIVATE):
        certain = [(s.start, s.kind, s.end) for s in found[i].certain]
        assert certain == [(a, personal_data.KINDS[k], b) for a, k, b in sorted(_expected(text or ""))]
        assert set(certain) <= {(s.start, s.kind, s.end) for s in found[i].spans}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(_docs(spark, PRIVATE)).collect()}
    assert masked[5] == "é 日本 x@y.zz".replace("x@y.zz", "<email>") and masked[7] == PRIVATE[7] and masked[8] is None


def test_votes_decide_on_doubtful_numbers(spark):
    sure = [f"tel +1 (212) 555-{i:04d} and on" for i in range(200)]
    other = [f"version {i}.{i % 7} in {1990 + i % 30}" for i in range(200)]
    model = personal_data.learn_spans(_docs(spark, sure + other))
    assert personal_data.personal_spans("version 12.2024 of it", model)[1] == []
    assert personal_data.personal_spans("phone: (212) 555-01 2345 now", model)[1] == [(7, 3, 24)]


def test_numbers_side_by_side_are_candidates_of_their_own():
    def pieces(text):
        return [text[a:b] for a, _, b in personal_data.doubtful_spans(text, personal_data.certain_spans(text))]
    assert pieces("phone: (212) 555-0123 10.0.0.1") == ["(212) 555-0123"]
    assert pieces("10.0.0.1 212 555 0123, x") == ["212 555 0123"]
    assert pieces("call 2125550123 2125550199") == ["2125550123", "2125550199"]
    assert pieces("call (212) 555-0123 (212) 555-0199 now") == ["(212) 555-0123", "(212) 555-0199"]
    assert pieces("2023 212-555-0123") == ["2023", "212-555-0123"]
    assert pieces("tel 1 2125550123") == ["1 2125550123"]
    assert pieces("4111 1111 1111 1112") == ["4111 1111 1111 1112"]


def test_spelled_out_addresses_need_no_digit(spark):
    texts = ["write to jane (at) example (dot) com", "email joe [at] example.org today", "none (at all) here"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(_docs(spark, texts)).collect()}
    assert masked == {0: "write to <email>", 1: "email <email> today", 2: texts[2]}
    found = {r.id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0]] == [("email", 9, 36)] and not found[2]


def test_quality_rules_count_as_plain_python(spark, texts):
    found = {r.id: r for r in perplexity_rules.apply_quality_rules(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + s for k, w in enumerate(windows) if counts[w] > 1 for s in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(found[i][c] for c in perplexity_rules.COUNTS) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert found[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (found[i].base_failed and found[i].kept)


def test_perplexity_rejects_noise_and_keeps_prose(spark):
    r = random.Random(6)
    syllables = ["an", "the", "ti", "on", "er", "in", "ou", "st"]
    prose = [" ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(r.randint(60, 300))) for _ in range(300)]
    noise = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(800)) for _ in range(5)]
    noise += ["".join(r.choice("QXZJ#~{}^") + r.choice("  qxzj") for _ in range(400)) for _ in range(5)]
    found = perplexity_rules.apply_quality_rules(_docs(spark, prose + noise)).toPandas().set_index("id").sort_index()
    assert found.kept[:300].all() and not found.kept[300:].any()


def test_perplexity_tells_letters_of_every_script_apart(spark):
    r = random.Random(8)
    syllables = ["ва", "где", "ми", "ли", "ежик", "за", "бал", "де"]
    prose = [" ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(r.randint(60, 300))) for _ in range(205)]
    odd = ["".join(c if c == " " else chr(ord(c) + 3) for c in text) for text in prose[200:]]
    found = perplexity_rules.apply_quality_rules(_docs(spark, prose[:200] + odd)).toPandas().set_index("id").sort_index()
    assert found.kept[:200].all() and not found.kept[200:].any()


def test_language_models_know_every_five_gram(spark):
    texts = ["Été 12, été 34", "ÉTÉ 12", "日本 #1", "", None, "Été 12, été 34"]
    docs = spark.createDataFrame([(lang, text) for text in texts for lang in ("fr", None)], "lang string, text string")
    grams = {(b"\0" * 4 + data)[i:i + 5] for data in ((text or "").encode() for text in texts) for i in range(len(data))}
    found = perplexity_rules.language_models(docs).toPandas()
    languages = found.groupby(found.code // 2 ** 40).code.apply(lambda codes: {(c % 2 ** 40).to_bytes(5, "big") for c in codes})
    assert len(found) == 2 * len(grams) and list(languages) == [grams, grams]
    assert (found.bits0 > 0).all() and (found.bits1 > 0).all()


def test_classifier_on_held_out_rows(spark):
    r = random.Random(7)
    def text(good):
        words = ["".join(r.choices("aeinorst", k=r.randint(2, 8))) for _ in range(r.randint(20, 90))]
        return " ".join(words if good else [w.upper() + r.choice(["!!", "$", "#"]) if r.random() < 0.6 else w for w in words])
    good = [i % 3 != 0 for i in range(900)]
    docs = _docs(spark, [*map(text, good), None, ""])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i < 600] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = text_quality.quality_scores(docs, labels).toPandas().set_index("id").score
    assert len(found) == 902 and found.between(0, 1).all()
    assert np.mean([(found[i] >= 0.5) == good[i] for i in range(600, 900)]) > 0.95
    kept = text_quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(found.index[found >= 0.5])


def test_empty_tables(spark):
    docs, labels = _docs(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    for found in (mixing.mixed_copies(docs), mixing.mix_documents(docs), sentencepiece_codec.encode_texts(docs),
                  near_duplicates.near_duplicates(docs), personal_data.find_personal_data(docs),
                  perplexity_rules.apply_quality_rules(docs), text_quality.quality_scores(docs, labels)):
        assert found.count() == 0


def test_long_runs_of_digits_take_little_time():
    for text in ("7" * 1_000_000, "1." * 500_000, "+1 " * 300_000, "(1) " * 50_000):
        began = time.process_time()
        personal_data.doubtful_spans(text, personal_data.certain_spans(text))
        assert time.process_time() - began < 5
    assert personal_data.certain_spans("x1234.1.1.1 10.0.0.1.2.3.4.5") == [(12, 1, 20), (21, 1, 28)]
