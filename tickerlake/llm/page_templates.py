"""Extract the main text of web pages by deducing each site's template.

Pages of one host come from one template. Its parts are tokens (tags and text
blocks, told apart by the elements around them) that occur equally often on
the same pages: such tokens form an equivalence class. A text in a class of
several tokens belongs to the template if it is on nearly all pages that have
the element around it. So each layout of a host is measured by its own pages.
Within an article that element is the article itself, so that a passage which
some articles share stays. What remains on a page are the slots, which hold its
own content; those in menus, footers, adverts and the like are left out.

Occurrence vectors are never gathered: Spark reduces each to a checksum, so a
host may hold any share of all pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.shared import stored

#: Different pages of a host that a template token must be on, at least.
MIN_PAGES = 8
#: And the share of the different pages with the element around it.
MIN_PAGE_SHARE = 0.9
#: Tokens in a class of the template, at least.
MIN_CLASS_TOKENS = 2
#: Tokens of all templates together up to which they may be broadcast (8 bytes each).
MAX_BROADCAST_TOKENS = 1_000_000

#: Elements whose content is not text of the page.
RAW = "script|style|noscript|template|textarea|svg|annotation-xml|annotation|iframe|object|select|title"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|annotation(?:-xml)?)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"  # empty elements
    rf"|<({RAW})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements of formulas: their texts stay in the line, apart from each other.
FORMULA = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
                    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none "
                    "semantics".split())
#: Elements that never hold main text.
SIDE = frozenset("head nav footer aside form button menu dialog fieldset".split())
#: Names in class, id or role, or their last parts, that mark an element as no main text.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu menubar modal nav navbar navigation newsletter "
    "notice notices popup promo promoted promotion related replies search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
#: First parts of names that say what an element has or lacks, not what it is.
DESCRIBING = frozenset("has have no not with without".split())
MAIN = frozenset(("article", "main"))
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PARTS = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")


class Block(NamedTuple):
    """A text block with its token, that of the element it is measured by, and where it stands."""

    text: str
    token: int
    base: int
    side: bool
    main: bool


@dataclass(eq=False)
class _Element:
    name: str
    token: int
    outer: _Element | None = None
    #: It or an element around it never holds main text.
    side: bool = False
    main: bool = False
    #: Its names mark it as no main text: 2 by a whole name, 1 by the last part of one.
    marked: int = 0

    def base(self) -> int:
        """Token of the outermost main element around, or else its own."""
        at = self
        while at.main and at.outer.main:
            at = at.outer
        return at.token

    def chain(self) -> Iterator[_Element]:
        at = self
        while at:
            yield at
            at = at.outer


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) >> 1


def _mark(names: list[str]) -> int:
    """How names mark an element as no main text: 2 by a whole name, 1 by a last part, or 0."""
    found = 0
    for name in names:
        parts = [x.lower() for x in NAME_PARTS.split(name) if x]
        if parts and parts[-1] in SIDE_NAMES and parts[0] not in DESCRIBING:
            found = max(found, 2 if len(parts) == 1 else 1)
    return found


def _side_elements(elements: list[_Element], mains: list[_Element]) -> set[_Element]:
    """Elements without main text, in page order.

    Names don't count on the page's main elements and on what is around all of
    them; around some of them, only whole names count. An article that is
    named as a comment or the like is a main element only if there is no other.
    """
    mains = [x for x in mains if x.name != "article" or x.marked < 2] or mains
    around = [set(x.chain()) for x in mains]
    some = set().union(*around)
    exempt = set(mains).union(set.intersection(*around) if around else ())
    side: set[_Element] = set()
    for x in elements:
        if x.side or x.outer in side or x.marked and x not in exempt and (x.marked == 2 or x not in some):
            side.add(x)
    return side


def parse_page(html: str | None) -> tuple[list[Block], Counter]:
    """Text blocks of a page in order, and how often each of its tokens occurs."""
    root = _Element("", _token(""))
    open_, found_blocks, tokens, held = [root], [], Counter([root.token]), []
    elements, mains = [root], []

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            at = open_[-1]
            token = _token(str(at.token), text)
            tokens[token] += 1
            found_blocks.append((text, token, at.base(), at))

    for found in TOKEN.finditer(html or ""):
        _, closing, name, attributes, text = found.groups()
        if text is not None:
            held.append(text)
            continue
        if name is None:
            continue
        name = name.lower()
        if name in FORMULA:
            held.append(" ")
            continue
        if name in INLINE:
            if name == "br":
                held.append(" ")
            continue
        close_block()
        if closing:
            if any(x.name == name for x in open_):
                while open_.pop().name != name:
                    pass
            continue
        if name in VOID:
            continue
        if open_[-1].name == "p" or open_[-1].name == name in ("li", "dt", "dd", "tr", "td", "th", "option"):
            open_.pop()  # its end tag may be left out
        outer = open_[-1]
        whole = [y for x in NAMED.findall(attributes) for y in "".join(x).split()]
        names = {part.lower() for x in NAMED.findall(attributes) for part in NAME_PARTS.split("".join(x))}
        element = _Element(name, _token(str(outer.token), name, " ".join(sorted(names))), outer,
                           outer.side or name in SIDE or name == "header" and not outer.main,
                           outer.main or name in MAIN or "main" in names,
                           0 if name in ("html", "body") else _mark(whole))
        elements.append(element)
        if not element.side and (name in MAIN or "main" in whole):
            mains.append(element)
        tokens[element.token] += 1
        tokens[-1 - element.token] += 1  # its end tag
        open_.append(element)
    close_block()
    side = _side_elements(elements, mains)
    return [Block(*x, at in side, at.main) for *x, at in found_blocks], tokens


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The slots of a page that hold its main text, one line per block."""
    slots = [x for x in parse_page(html)[0]
             if not x.side and x.token not in template]
    return "\n".join(x.text for x in ([x for x in slots if x.main] or slots))


def deduce_templates(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Template texts of each host as tokens, from columns ``host`` and ``html``.

    Pages with equal text count once, so that copies of a page don't make its
    text a template.
    """

    def tokenise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hosts, tokens, bases, counts, texts, sizes = [], [], [], [], [], []
            for host, html in zip(frame["host"], frame["html"]):
                blocks, found = parse_page(html)
                base = {x.token: x.base for x in blocks}
                tokens += found
                bases += [base.get(x, x) for x in found]
                counts += found.values()
                hosts.append(host)
                texts.append(_token(*(x.text for x in blocks if not x.side)))
                sizes.append(len(found))
            yield pd.DataFrame({"host": np.repeat(np.array(hosts, np.int64), sizes), "token": tokens, "base": bases,
                                "page": np.repeat(np.array(texts, np.int64), sizes), "n": counts})

    tokens = pages.mapInPandas(tokenise, "host long, token long, base long, page long, n int").distinct()
    vectors = (tokens.groupBy("host", "token", "base")
               .agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"))
               .where(F.col("pages") >= MIN_PAGES))
    vectors = stored(spark, vectors, "vectors")
    # An element is its own base; only texts can leave a page, so only they are gathered.
    sizes = vectors.where("token = base").select("host", "base", F.col("pages").alias("base_pages"))
    classes = (vectors.join(sizes, ["host", "base"]).where(F.col("pages") >= MIN_PAGE_SHARE * F.col("base_pages"))
               .groupBy("host", "pages", "vector")
               .agg(F.count("*").alias("n"), F.collect_list(F.when(F.expr("token != base"), F.col("token"))).alias("tokens"))
               .where((F.col("n") >= MIN_CLASS_TOKENS) & (F.size("tokens") > 0)))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def extract_main_text(spark: SparkSession, pages: DataFrame, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page with its main text.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line break. A null or empty page has an
    empty text. Pages without a host share one; hosts with few pages have no
    template, and what their elements say about themselves decides. Rows that
    repeat an id are all returned; other columns are ignored.

    Columns: the id, the url, ``text``, ``n_chars``.
    """
    host = F.regexp_extract(F.lower(F.coalesce(F.col(url_col), F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.xxhash64(host).alias("host"))
    templates = stored(spark, deduce_templates(spark, rows.select("host", "html")), "templates")
    # Few templates go to the pages; else pages and templates meet by host.
    if (templates.agg(F.sum(F.size("template") + 1)).first()[0] or 0) <= MAX_BROADCAST_TOKENS:
        templates = F.broadcast(templates)

    def extract(htmls: pd.Series, found: pd.Series) -> pd.Series:
        known: dict[bytes, frozenset[int]] = {}
        texts = []
        for html, template in zip(htmls, found):
            key = b"" if template is None else np.asarray(template, np.int64).tobytes()
            if key not in known:
                known[key] = frozenset(np.frombuffer(key, np.int64).tolist())
            texts.append(main_text(html, known[key]))
        return pd.Series(texts, dtype=object)

    text = F.pandas_udf(extract, "string")(F.col("html"), F.col("template"))
    return (rows.join(templates, "host", "left")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
