"""Main text of web pages by wrapper induction.

Pages of one host come from the same few templates. A text that at least half of all different
pages of a host have at the same place belongs to a template; what varies from page to page is
the host's content. Each page is read without its template texts, and never at a single place
of the page only, so a headline or lead beside the body stays. What HTML itself names as
navigation, form, script and the like is no text, unless it wraps the article itself. Where
``article`` or ``main`` elements hold the page's first heading or most of what is left, they are
the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.rows import small_enough, written
from livetally.session import new_scratch_dir

# A text belongs to a template if so many different pages of the host have it, and this share of all its different pages.
TEMPLATE_PAGES = 4
TEMPLATE_SHARE = 0.5
# Pages that have all but this share of their text in common are copies of one page.
OWN_SHARE = 0.2
# Elements nested deeper than this count as empty ones beside their text, much as browsers treat them.
MAX_DEPTH = 250

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
NO_TEXT = frozenset("applet aside audio button canvas datalist dialog footer form head header iframe label legend map menu nav noscript object script select style svg template textarea title video".split())
# Words in class, id or role that mark an element as no part of the article.
NOISE = frozenset("""
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share sharing sidebar
    social sponsor sponsored subscribe toolbar widget
""".split())
ARTICLE = ("article", "main")
# In an article these mark its headline, not the head of the page.
HEADLINE = frozenset("banner header masthead".split())
# What a class says about the element beside or below, such as has-sidebar.
ABOUT_OTHERS = ("has-", "no-", "with-", "without-")


@dataclass
class Node:
    """An element with its child nodes and texts in page order."""

    tag: str
    name: str = ""
    noise: bool = False
    parts: list = field(default_factory=list)


class _Tree(HTMLParser):
    CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
                 "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "tbody"]),
                 "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        # Elements that may hold the page's text, each with the elements around it.
        self.candidates: list[tuple[Node, list[Node]]] = []

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            self.open = [self.root] if tag == "body" else self.open
            return
        if tag in ARTICLE:
            # no menu holds an article, so one that is still open was never closed
            menu = next((i for i, n in enumerate(self.open) if n.tag in ("nav", "menu")), len(self.open))
            del self.open[menu:]
        # an open paragraph, item or cell ends where the next one starts, and with it what it holds
        for i in range(len(self.open) - 1, 0, -1):
            if tag in self.CLOSED_BY.get(self.open[i].tag, ()):
                del self.open[i:]
            elif self.open[i].tag not in INLINE:
                break
        marks = [v for k, v in attrs if k in ("class", "id", "role") and v]
        node = Node(tag, f"{tag}.{marks[0]}" if marks else tag, self._is_noise(tag, marks))
        if tag in ARTICLE:
            self.candidates.append((node, self.open[1:]))
        elif tag == "h1":
            self.candidates += [(n, self.open[1:i + 1]) for i, n in enumerate(self.open) if n.tag == "form"]
        self.open[-1].parts.append(node)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(node)

    def _is_noise(self, tag: str, marks: list[str]) -> bool:
        names = [n for m in marks for n in m.split() if not n.startswith(ABOUT_OTHERS)]
        if tag in ARTICLE:  # classes of an article also name its topics, so only whole ones count
            return not NOISE.isdisjoint(names)
        words = {w for n in names for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", n).lower())}
        found = words & NOISE | {tag} & NO_TEXT
        return bool(found - HEADLINE if found and any(n.tag in ARTICLE for n in self.open) else found)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str | None) -> Node:
    """The DOM tree of a page. Tags left open are closed where HTML closes them."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    hidden = [(_text_length(node), around) for node, around in tree.candidates if any(n.noise for n in around)]
    if hidden:
        length, around = max(hidden, key=lambda x: x[0])
        if length > _text_length(tree.root):  # then what seemed a form or sidebar is the page
            for node in around:
                node.noise = False
    return tree.root


def _text_length(page: Node) -> int:
    return sum(len(text) for _, text, _ in blocks(page))


def blocks(page: Node) -> list[tuple[str, str, bool]]:
    """Path and text of all blocks of a page in page order, and whether they stand in an article.

    White space is normalised; no text is empty.
    """
    out = [["", "", False]]

    def walk(at: Node, path: str, article: bool) -> None:
        for part in at.parts:
            if isinstance(part, str):
                out[-1][1] += part
            elif part.tag == "br":
                out[-1][1] += "\n"
            elif not part.noise:
                block, below, inside = part.tag not in INLINE, f"{path}/{part.name}", article or part.tag in ARTICLE
                if block:
                    out.append([below, "", inside])
                walk(part, below, inside)
                if block:
                    out.append([path, "", article])

    walk(page, "", False)
    return [(p, t, a) for p, b, a in out if (t := " ".join(b.split()))]


def _digest(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode(errors="replace")) >> 1


_HEADED = re.compile(r"/(?:h1|main)(?![^./])")


def main_text(html: str | None, fixed: list[int] | None) -> str:
    """The text of a page without the template texts ``fixed``; blocks are joined by line feeds."""
    drop = set() if fixed is None else set(fixed)
    kept = [(p, t, a) for p, t, a in blocks(parse(html)) if not drop or _digest(p, t) not in drop]
    texts, inside = [t for _, t, _ in kept], [t for _, t, a in kept if a]
    headed = any(a and _HEADED.search(p) for p, _, a in kept)
    return "\n".join(inside if headed or 2 * sum(map(len, inside)) >= sum(map(len, texts)) else texts)


def host(url: Column) -> Column:
    """The host of a URL in small letters; null if it has none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _page_texts(html: Column) -> Column:
    """Hash and length of each different text of a page, with its path."""
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"text": h, "chars": n} for h, n in {_digest(p, t): len(t) for p, t, _ in blocks(parse(x))}.items()]
                             for x in batch], dtype=object)

    return F.pandas_udf(find, "array<struct<text long, chars long>>")(html)


def learn_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``fixed``, the hashes of its template texts, for each host of ``pages`` (``url``, ``html``) that has any.

    Every page counts. One with n copies, itself included, counts as 1/n: n is how many pages
    have the rarer texts of the page, those that make up ``OWN_SHARE`` of it.
    """
    folder = new_scratch_dir(pages.sparkSession, "templates")
    known = pages.select(host(F.col("url")).alias("host"), "html").where("host is not null and html is not null")
    texts = written(known.select("host", F.xxhash64("html").alias("page"), F.inline(_page_texts(F.col("html")))), f"{folder}/texts").distinct()
    recurring = written(texts.groupBy("host", "text").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/recurring")
    counted = texts.join(small_enough(recurring), ["host", "text"], "left")
    copies = F.percentile(F.coalesce("n", F.lit(1)), OWN_SHARE, F.col("chars"))
    by_page = counted.groupBy("host", "page").agg((1 / copies).alias("share"), F.collect_list(F.when(F.col("n") > 1, F.col("text"))).alias("texts"))
    # the null text stands for the page itself
    each = by_page.select("host", "share", F.explode(F.concat(F.array(F.lit(None).cast("long")), "texts")).alias("text"))
    sums = written(each.groupBy("host", "text").agg(F.round(F.sum("share"), 6).alias("pages")), f"{folder}/sums")
    hosts = sums.where("text is null").select("host", F.greatest(F.lit(TEMPLATE_PAGES), TEMPLATE_SHARE * F.col("pages")).alias("least"))
    fixed = sums.where("text is not null").join(small_enough(hosts), "host").where("pages >= least")
    return fixed.groupBy("host").agg(F.collect_list("text").alias("fixed"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty page has an empty text. Each host's template texts are learnt first.
    """
    templates = written(learn_templates(pages), new_scratch_dir(pages.sparkSession, "wrappers"))

    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, fixed in batches:
            yield pd.Series([main_text(*x) for x in zip(html, fixed)], dtype=object)

    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host")).join(small_enough(templates, 20_000), "host", "left")
    return rows.select("page_id", "url", F.pandas_udf(read, "string")("html", "fixed").alias("text"))
