"""Extract the main text of web pages by finding the template that pages of one host share.

A page is a row of tokens: tags with their attributes, and blocks of text.  A
template's tokens occur equally often on every page made from it, so tokens
with the same occurrence vector form an equivalence class.  A vector over all
pages of a host would grow with the host; its fingerprint, an exclusive or of
hashed (page, count) pairs, is as good for telling equal ones and is summed
by Spark in any order.  A class counts if it spans enough pages and its
tokens keep their order on a page; nested classes add up to the template.
What a template fixes is dropped, and the slots between stay, except those
inside elements that never hold an article.

A host whose pages hold few different texts has no template, so that an
article under several addresses isn't taken for one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.html_parts import BLOCKS, PART, joined_blocks
from salesmart.operators import checkpointed

# Fewest pages of a host on which tokens occur alike before they count as a template.
LEAST_PAGES = 5

_NEVER = frozenset("nav footer aside form head button select dialog menu iframe object".split())
_SIDE = re.compile(r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?<!without-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|"
                   r"cookies?|disqus|footer|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|"
                   r"share|sharing|sidebar|site-header|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.I)
# Elements that hold the article whatever their class says about the page.
_ALWAYS = frozenset("html body main article".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def page_tokens(html: str) -> list[tuple[int, str | None]]:
    """Hash of each token, with the text of text tokens and None for tags."""
    found = []
    for part in PART.finditer(html):
        if part["text"]:
            if text := part["text"].strip():
                found.append((_hash(text), text))
        elif part["tag"]:
            found.append((_hash(part[0]), None))
    return found


def page_templates(pages: DataFrame, id_col: str = "page_id", host_col: str = "host", html_col: str = "html",
                   least_pages: int = LEAST_PAGES) -> DataFrame:
    """``of_host`` and ``template``, the tokens its pages share in order of appearance."""
    source = pages.select(F.col(host_col).alias("host"), F.xxhash64(F.col(id_col), F.col(html_col)).alias("page"),
                          F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))

    def occur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, int], list[int]] = {}
            for host, page, html in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = page_tokens(html)
                place = {token: at for at, (token, _) in reversed(list(enumerate(tokens)))}
                seen[host, _hash("whole\n" + "\n".join(text for _, text in tokens if text))] = [0, 0, 0, 1]
                for token, count in Counter(token for token, _ in tokens).items():
                    own = seen.setdefault((host, token), [0, 0, 0, 0])
                    own[0] ^= _hash(f"{page} {count}")
                    own[1] += 1
                    own[2] += place[token]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int64()),
                 *(pa.array([v[i] for v in seen.values()], pa.int64()) for i in range(4))],
                ["host", "token", "vector", "pages", "place", "whole"])

    every = checkpointed(
        source.mapInArrow(occur, "host string, token long, vector long, pages long, place long, whole long")
        .groupBy("host", "token").agg(F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"),
                                      F.sum("place").alias("place"), F.max("whole").alias("whole"))
        .where((F.col("pages") >= least_pages) | (F.col("whole") > 0)), "page-tokens")
    varied = (every.where("whole > 0").groupBy(F.col("host").alias("varied")).agg(F.count(F.lit(1)).alias("texts"))
              .where(F.col("texts") >= least_pages))
    tokens = every.where((F.col("whole") == 0) & (F.col("pages") >= least_pages)).join(
        varied, F.col("host").eqNullSafe(F.col("varied")), "left_semi")
    # What most pages of a host share; a class of one token has nothing to nest in.
    classes = (tokens.groupBy("host", "vector", "pages")
               .agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("tokens")).where(F.size("tokens") > 1))
    usual = classes.groupBy(F.col("host").alias("of_host")).agg(F.max("pages").alias("most"))
    return (classes.join(usual, F.col("host").eqNullSafe(F.col("of_host"))).where("2 * pages > most").groupBy("of_host")
            .agg(F.transform(F.sort_array(F.flatten(F.collect_list("tokens"))), lambda t: t["token"]).alias("template")))


def main_text(html: str, template: dict[int, int]) -> str:
    """Text of a page's slots that can hold the article.

    ``template`` gives each fixed token's place.  A token out of order, such
    as a fixed phrase that an article happens to use, is left in the text.
    ``article`` and ``main`` elements bound the text if they hold most of it.
    """
    pieces: list[tuple[bool, str | None]] = []
    open_tags: list[tuple[str, bool]] = []
    hidden = article = 0
    at = -1
    for part in PART.finditer(html):
        if text := part["text"]:
            if not hidden:
                place = template.get(_hash(text.strip()), -1) if template else -1
                if place > at:
                    at = place
                else:
                    pieces.append((article > 0, text))
            continue
        tag = (part["tag"] or "").lower()
        if not tag:
            continue
        if template and (place := template.get(_hash(part[0]), -1)) > at:
            at = place
        if tag in BLOCKS:
            pieces.append((article > 0, None))
        elif tag == "br":
            pieces.append((article > 0, " "))
        if part["end"]:
            if any(name == tag for name, _ in open_tags):  # what was left open inside ends here, too
                while True:
                    name, hides = open_tags.pop()
                    hidden -= hides
                    article -= name in ("article", "main")
                    if name == tag:
                        break
        elif tag not in _VOID and (tag in BLOCKS or tag in _NEVER) and tag not in ("p", "li") and not part["more"].endswith("/"):
            hides = tag in _NEVER or tag == "header" and not article or bool(
                part["more"] and tag not in _ALWAYS and _SIDE.search(part["more"]))
            open_tags.append((tag, hides))
            hidden += hides
            article += tag in ("article", "main")
    everything, inside = joined_blocks(text for _, text in pieces), joined_blocks(text for own, text in pieces if own)
    return inside if 2 * len(inside) >= len(everything) else everything


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """``id``, ``url`` and ``text`` of every page.

    Null and empty pages have an empty text.  Pages without a host form a
    group of their own; hosts with fewer than ``least_pages`` pages have no
    template, and only the kinds of elements decide.  Repeated rows are each
    extracted.
    """
    source = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)).alias("host"),
        F.col(html_col).cast("string").alias("html"))
    templates = checkpointed(page_templates(source, "id", least_pages=least_pages), "page-templates")
    joined = (source.join(templates, F.col("host").eqNullSafe(F.col("of_host")), "left")
              .select("id", "url", F.coalesce("html", F.lit("")).alias("html"), "template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[tuple[int, ...], dict[int, int]] = {}
        for batch in batches:
            texts = []
            for html, template in zip(batch["html"].to_pylist(), batch["template"]):
                key = template.values.to_numpy(zero_copy_only=False).tobytes() if template.is_valid else b""
                if key not in places:
                    if len(places) > 1000:
                        places.clear()
                    places[key] = {token: at for at, token in enumerate(template.as_py() or ())}
                texts.append(main_text(html, places[key]))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    return joined.mapInArrow(extract, f"id {source.schema['id'].dataType.simpleString()}, url string, text string")
