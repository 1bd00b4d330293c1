"""Main text of web pages, by the template that the pages of a host share.

Every page becomes a sequence of tokens: its elements, named by their path, and its blocks
of text. The pages of a host that hold a token, and how often, are the token's occurrence
vector. Tokens with equal vectors form a class; it is valid when its tokens come in the same
order on every page. Valid classes nest by the paths of their elements into the host's
template. What varies between the template's tokens are its slots: the main text is in the
innermost element that holds most of a host's running text.

A page keeps the text blocks of its ``article`` or ``main`` element. Where it has none, it
keeps those of the host's main element, or of the whole page where that is unknown too.
Left out are elements that never hold main text (``nav``, ``footer``, ``form``, ...), those
whose class, id or role says so, and blocks that stand unchanged on all pages of a host.

An occurrence vector is a single number per token, added up from hashes of pages, so a host
of any size is counted in parts. A template needs ``LEAST_PAGES`` different pages. Null and
empty pages have an empty text. Pages without a host share no template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.storage import stored

LEAST_PAGES = 10
HOST_PARTS = 32
#: Of a host's running text; an element that holds this much holds the main text.
MAIN_SHARE = 0.7

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+|[^>]*+)>"""
    r"|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening element ends these before it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
NEVER_MAIN = frozenset("head nav footer aside form button select menu dialog object canvas audio video".split())
MAIN = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
CONTAINERS = frozenset("article main section div td body center".split())
#: Words in a class, id or role of parts that aren't main text.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices alert newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs pagination pager toolbar header masthead footer comment comments reply replies respond disqus share "
    "sharing social related recommended recommendations widget popup modal overlay search complementary contentinfo "
    "teaser".split()
)
#: A name that starts like this describes the element, not its content.
REMARKS = frozenset("has with no without is tag category".split())

TOKENS = "host STRING, page LONG, tokens ARRAY<STRUCT<token: LONG, times: INT, level: INT, words: INT>>"


def _hash(*parts: str | int) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest("\n".join(map(str, parts))) - (1 << 63)


def _is_side(tag: str, names: list[str]) -> bool:
    """Whether an element's tag and names say that it holds no main text."""
    if tag in NEVER_MAIN:
        return True
    if tag in ("html", "body"):
        return False
    if tag in MAIN:
        return not SIDE_WORDS.isdisjoint(names)
    for name in names:
        words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
        if words and words[0].lower() not in REMARKS and any(w.lower() in SIDE_WORDS for w in words):
            return True
    return tag == "header"


class _Element:
    """An open element: its path's hash, and what its place says about text inside."""

    __slots__ = ("tag", "path", "level", "side", "header", "main", "above")

    def __init__(self, tag: str, names: list[str], above: _Element | None) -> None:
        self.tag, self.above = tag, above
        self.path = _hash(above.path if above else 0, tag, *(re.sub(r"[-_]\d+", "", name) for name in names))
        self.level = above.level + 1 if above else 0
        side = _is_side(tag, names)
        # A header within the main text may hold its heading.
        heads = side and above is not None and above.main and (tag == "header" or any("header" in n for n in names))
        self.header = heads or (above is not None and above.header)
        self.side = (side and not heads) or (above is not None and above.side)
        self.main = tag in MAIN or (above is not None and above.main)


def blocks(html: str) -> Iterator[tuple[_Element, str | None]]:
    """The elements of a page as they open, with None, and its text blocks with the element they are in."""
    at, text, last = _Element("html", [], None), [], 0
    for found in MARKUP.finditer(html):
        if found.start() > last:
            text.append(html[last : found.start()])
        last = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if line := _line(text):
            yield at, line
        text = []
        if found[2]:
            above = at
            while above and above.tag != tag:
                above = above.above
            at = above.above or above if above else at
            continue
        if tag == "html":
            continue
        if at.tag == "p" or at.tag in HEADINGS and tag in HEADINGS:
            at = at.above
        while at.above and at.tag in ENDED_BY.get(tag, ()):
            at = at.above
        names = [name for x in NAMED.findall(found[4]) for name in "".join(x).split()] if "=" in found[4] else []
        opened = _Element(tag, names, at)
        yield opened, None
        if tag not in EMPTY and not found[4].endswith("/"):
            at = opened
    text.append(html[last:])
    if line := _line(text):
        yield at, line


def _line(text: list[str]) -> str:
    return " ".join(unescape("".join(text)).split())


def _kept(at: _Element) -> bool:
    """Whether text directly in an element can be main text."""
    return not at.side and (not at.header or at.tag in HEADINGS)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, tokens = [], []
        for html in batch["html"].to_pylist():
            seen: dict[int, dict] = {}
            for at, text in blocks(html):
                own = at.path if text is None else _hash(at.path, text)
                level = at.level if text is None and at.tag in CONTAINERS else -1
                token = seen.setdefault(own, {"token": own, "times": 0, "level": level, "words": 0})
                token["times"] += 1
                around = at if text is not None and _kept(at) else None
                while around and around.above:
                    seen[around.path]["words"] += text.count(" ") + 1
                    around = around.above
            pages.append(_hash(html))
            tokens.append(list(seen.values()))
        kind = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32()), ("level", pa.int32()), ("words", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(pages, pa.int64()), pa.array(tokens, kind)], ["host", "page", "tokens"])


def page_host(url: Column) -> Column:
    """The host of an address in lower case, or null."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def host_templates(pages: DataFrame) -> DataFrame:
    """Rows (host, fixed, main) from ``pages`` (host, html).

    ``fixed`` lists the tokens that stand once on every page of the host, ``main`` is the
    path of the element with the main text. Copies of a page count once.
    """
    known = pages.where("host IS NOT NULL AND html <> ''").select("host", "html")
    seen = stored(known.mapInArrow(_tokens, TOKENS).dropDuplicates(["host", "page"]), "page_tokens")
    sizes = seen.groupBy("host").agg(F.count("*").alias("size")).where(F.col("size") >= LEAST_PAGES)
    vectors = seen.select("host", "page", F.explode("tokens").alias("t")).groupBy("host", "t.token").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("page", "t.times")).alias("vector"),
        F.max("t.times").alias("times"),
        F.max("t.level").alias("level"),
        F.sum("t.words").alias("words"),
    )
    # A page has its own tokens only, so those on half of a host's pages are few.
    frequent = stored(vectors.join(sizes, "host").where("2 * n >= size"), "frequent_tokens")
    classes = frequent.groupBy("host", "vector").agg(F.collect_list("token").alias("members"))
    classes = classes.where(F.size("members") > 1).groupBy("host").agg(F.collect_list(F.struct("vector", "members")).alias("classes"))
    order = F.transform("classes", lambda c: F.struct(
        c["vector"].alias("vector"),
        F.xxhash64(F.filter("tokens.token", lambda t: F.array_contains(c["members"], t))).alias("order"),
        F.exists("tokens.token", lambda t: F.array_contains(c["members"], t)).alias("here"),
    ))
    # Every part of a large host meets a copy of its few classes.
    classes = classes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    parts = seen.withColumn("part", F.pmod(F.xxhash64("page"), F.lit(HOST_PARTS)))
    orders = parts.join(classes, ["host", "part"]).select("host", F.explode(order).alias("c")).where("c.here")
    valid = orders.groupBy("host", "c.vector").agg(F.min("c.order").alias("a"), F.max("c.order").alias("b")).where("a = b")
    template = frequent.join(valid.select("host", "vector"), ["host", "vector"])
    once = (F.col("n") == F.col("size")) & (F.col("times") == 1)
    running = template.where(once).groupBy("host").agg(
        F.max("words").alias("most"),
        F.collect_list(F.when(F.col("level") >= 0, F.struct("level", "words", "token"))).alias("elements"),
        F.collect_list("token").alias("fixed"),
    )
    full = F.filter("elements", lambda e: (e["words"] > 0) & (e["words"] >= MAIN_SHARE * F.col("most")))
    return running.select("host", "fixed", F.array_max(full)["token"].alias("main"))


def main_text(html: str | None, fixed: list[int], main: int | None) -> str:
    """The main text of a page, given its host's template."""
    fixed_tokens = set(fixed)
    found, has_main, has_element = [], False, False
    for at, text in blocks(html or ""):
        if text is None:
            has_main |= at.main and not at.side
            has_element |= at.path == main
        elif _kept(at) and _hash(at.path, text) not in fixed_tokens:
            found.append((at, text))
    if has_main:
        found = [x for x in found if x[0].main]
    elif has_element:
        found = [x for x in found if _is_inside(x[0], main)]
    return "\n".join(text for _, text in found)


def _is_inside(at: _Element | None, path: int) -> bool:
    while at and at.path != path:
        at = at.above
    return at is not None


def page_texts(pages: DataFrame) -> DataFrame:
    """A row (page_id, url, text) for each row of ``pages`` (page_id, url, html)."""
    pages = pages.select("page_id", "url", page_host(F.col("url")).alias("host"), "html")
    templates = stored(host_templates(pages), "templates")

    @F.arrow_udf("string")
    def extract(html: pa.Array, fixed: pa.Array, main: pa.Array) -> pa.Array:
        rows = zip(html, fixed, main, strict=True)
        return pa.array([main_text(h.as_py(), f.as_py() or [], m.as_py()) for h, f, m in rows], pa.string())

    return pages.join(templates, "host", "left").select("page_id", "url", extract("html", "fixed", "main").alias("text"))
