"""Pages, archives, token files and vectors on small made-up rows, odd ones included."""

from __future__ import annotations

import gzip
import json
import zlib

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import neighbour_graph, page_templates, token_files, web_archive


def _page(i, article):
    return (f"<html><head><title>t{i}</title><style>p{{}}</style></head><body><div class=top>Daily &amp; News</div><nav><a href=/>"
            f"Home {i}</a></nav><div id='sidebar'>Side {i}</div><div class=story>{article}</div><p>All rights reserved</p>"
            f"<!-- c --><div class='comments'><p>Reader {i}</p></div><footer>f{i}</footer></body></html>")


def test_template_text_is_dropped_and_slots_stay(spark):
    pages = [(i, f"http://h.example/{i}", _page(i, f"<h1>Head {i}</h1><p>Text  {i}\n<b>of {i}</b>. {i}<p>More &lt;{i}&gt;")) for i in range(12)]
    pages += [(20, None, "<p>alone</p>"), (21, "http://h.example/x", None), (22, "bad", ""), (23, "http://k.example/", "<article>a<br>b</article> c")]
    found = {r.id: r.text for r in page_templates.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == 16
    for i in range(12):
        assert found[i] == f"Head {i}\nText {i} of {i}. {i}\nMore <{i}>"
    assert (found[20], found[21], found[22], found[23]) == ("alone", "", "", "a b")


def test_articles_are_never_lost(spark):
    story = "<p>A long story that goes on for a while.</p><p>And its second part.</p>"
    wrapped = ['<body class="has-sidebar">{}</body>', '<div class="no-sidebar">{}</div>', '<article class="comment-open">{}</article>',
               "<div>{}</div><article>teaser</article>"]
    pages = [(i, f"http://h{i}.example/", shape.format(story)) for i, shape in enumerate(wrapped)]
    pages += [(10 + i, f"http://copies.example/{i}", f"<div>Menu</div>{story}") for i in range(8)]
    pages += [(30, "http://k.example/", "<div class='site-footer'>f</div><div class='cookie-banner'>c</div>" + story)]
    pages += [(40, "http://l.example/", "<a " * 200_000 + story)]
    found = {r.id: r.text for r in page_templates.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "A long story that goes on for a while.\nAnd its second part."
    assert found[0] == found[1] == found[2] == found[30] == text and found[3] == text + "\nteaser"
    assert all(found[10 + i].endswith(text) for i in range(8)) and found[40].endswith("And its second part.")


def _response(name, payload, extra=b""):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\n\r\n" + payload
    return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Target-URI: http://x.example/\r\n%s"
            b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (name, extra, len(http), http))


def test_archive_records_refer_to_their_response(spark):
    records = [_response(b"1", b"<title>T</title><a href='/l'>caf\xe9</a>", b"WARC-Payload-Digest: sha1:ABC\r\n"), _response(b"2", b""),
               None, b"", b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Record-ID: <r>\r\n\r\n", b"\xff\x00"]
    found = web_archive.derive_archive(spark.createDataFrame([(r,) for r in records], "record binary")).collect()
    assert len(found) == 4
    by = {(r.source_id, r.record_type): r for r in found}
    text, data = by["<urn:uuid:1>", "conversion"], json.loads(by["<urn:uuid:1>", "metadata"].block)
    assert text.block == "café" and text.refers_to == "<urn:uuid:1>" and text.source_digest == "sha1:ABC"
    assert data["title"] == "T" and data["links"] == ["/l"] and data["warc"]["warc-target-uri"] == "http://x.example/"
    assert by["<urn:uuid:2>", "conversion"].source_digest == web_archive.digest(b"")
    written = web_archive.warc_bytes(text.asDict())
    head, _, block = written.partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:1>" in head and block == "café".encode() + b"\r\n\r\n"


def test_encoded_bodies_are_decoded():
    page = "<title>T</title><p>Some long café text.</p>".encode() * 3
    chunks = lambda data: b"".join(b"%X;x=1\r\n%s\r\n" % (len(data[i:i + 20]), data[i:i + 20]) for i in range(0, len(data), 20)) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress(page), "deflate": zlib.compress(page), "Deflate": raw.compress(page) + raw.flush(),
              "GZIP": gzip.compress(page[:50]) + gzip.compress(page[50:]), "identity": page, "br": page, "x-gzip": page,
              "deflate, gzip": gzip.compress(zlib.compress(page))}
    expected = web_archive.page_summary(page.decode())[2]
    for encoding, body in packed.items():
        for chunked in (False, True):
            http = (b"HTTP/1.1 200 OK\r\nContent-Encoding: %s\r\n%s\r\n" % (
                encoding.encode(), b"Transfer-Encoding: chunked\r\n" * chunked)) + (chunks(body) if chunked else body)
            record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <1>\r\nContent-Length: %d\r\n\r\n" % len(http) + http
            metadata, conversion = web_archive.derived_records(record)
            assert conversion[-1] == expected and conversion[6] == web_archive.digest(body), encoding
    assert web_archive.joined_chunks(page) == page and web_archive.joined_chunks(b"") == b""
    assert web_archive.unpacked(gzip.compress(page)[:-12], "gzip").startswith(page[:20])
    assert web_archive.unpacked(b"\x00\x01", "br") == b"" and web_archive.unpacked(b"", "gzip") == b""


def test_documents_across_ranges(spark, scratch_dir):
    files = {"a": [1, 2, 9, 3, 9, 9, *[4] * 23, 9, 5], "b": [9], "c": [], "d": [7] * 16, "e": [*[1] * 7, 9, *[2] * 7, 9]}
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(f"{scratch_dir}/{name}")
    paths = spark.createDataFrame([(f"{scratch_dir}/{n}",) for n in [*files, "a"]] + [(None,)], "path string")
    found = token_files.count_document_tokens(paths, separator=9, block_tokens=8).orderBy("path", "document").collect()
    got = {name: [(r.first_token, r.n_tokens) for r in found if r.path.endswith(name)] for name in files}
    assert got == {"a": [(0, 2), (3, 1), (5, 0), (6, 23), (30, 1)], "b": [(0, 0)], "c": [], "d": [(0, 16)], "e": [(0, 7), (8, 7)]}


def test_token_counts_equal_a_plain_split_and_carry_ids(spark, scratch_dir):
    random = np.random.default_rng(5)
    rows, expected = [], {}
    for name in ("x", "y", "z"):
        documents = [random.integers(0, 9, random.integers(0, 30)) for _ in range(60)]
        np.concatenate([np.append(d, 9) for d in documents]).astype("<u2").tofile(f"{scratch_dir}/{name}")
        for i, document in enumerate(documents):
            rows.append((f"{scratch_dir}/{name}", i, len(rows) * 7, "extra"))
            expected[rows[-1][2]] = len(document)
    order = spark.createDataFrame([*rows, (f"{scratch_dir}/x", 60, -1, None)], "path string, document long, id long, n_tokens string")
    for size in (7, 64, 100_000):
        counts = token_files.count_document_tokens(order, separator=9, block_tokens=size)
        found = {r.id: r.n_tokens for r in token_files.name_documents(counts, order).collect()}
        assert found == {**expected, -1: None}
    unlisted = token_files.name_documents(counts, order.where("id > 0")).where("id IS NULL").collect()
    assert [(r.path[-1], r.document, r.n_tokens) for r in unlisted] == [("x", 0, expected[0])]


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(8)
    points = random.normal(size=(3000, 16))
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0]), (None, [1.0] * 16), (9005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 100 = 0").select("vec_id")
    found = neighbour_graph.nearest_neighbours(table, asked).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        apart = np.sqrt(((points - points[query]) ** 2).sum(1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(3000), apart))[:10]
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, 11))
        assert np.allclose(group.distance, apart[group.id], rtol=1e-12)
        hits += len({*best} & {*group.id})
        if query in (100, 200, 300):
            assert group.id.tolist() == [i for i in range(100, 111) if i != query][:10]
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 300


def test_one_huge_vector_changes_no_neighbours(spark):
    r = np.random.default_rng(8)
    points = r.normal(size=(900, 8)) * 0.1
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, [1e9] * 8), (5001, [1e200] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_neighbours(table, table.where("vec_id % 100 = 0").select("vec_id")).where("query_id < 5000").collect()
    hits = 0
    for query in range(0, 900, 100):
        apart = ((points - points[query]) ** 2).sum(1)
        apart[query] = np.inf
        hits += len({row.id for row in found if row.query_id == query} & set(apart.argsort()[:10].tolist()))
    assert hits >= 0.9 * 90


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<float>")
    found = neighbour_graph.nearest_neighbours(few, few.select("vec_id")).collect()
    assert sorted((r.query_id, r["rank"], r.id) for r in found) == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert neighbour_graph.nearest_neighbours(few.where(F.lit(False)), few.select("vec_id")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_templates.extract_main_text(pages).count() == 0
