"""Main text of web pages, found with a style tree of each site.

The pages of one host are merged into a tree whose nodes are elements with the same tag,
class and place. A node's importance comes from the entropy of its content and, to a smaller part,
of its presentation, the elements inside it: what repeats from page to page is page furniture,
whatever it is called, and what is new on every page is content. Branches below a threshold are cut
from each page. A heading belongs to what it heads and is cut only with the branch around it. Hosts
with few pages use what repeats from host to host. Elements that HTML itself declares as navigation, footers or forms, or that are named so,
are furniture as well. An article is judged like everything else on the page; it only weakens what
names around it say.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.sources.tables import read_table, stored

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|<[^<]*|[^<]+", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*["']?([^"'>]+)""", re.I)
#: Elements without an end tag, elements that hold no text of the page, and elements inside a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe object select".split())
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("head nav header footer aside form button dialog menu".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption legend summary".split())
PRESENTATION = 0.1  # its weight in the importance of a node with elements inside
#: Elements that make even an article furniture, such as a teaser in a side column.
AROUND_ARTICLE = frozenset("nav footer aside".split())
#: Words in class, id and role that name menus, notices, adverts and reader comments.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|menu|nav\w*|breadcrumbs?|"
    r"sidebar|widget|footer|header|masthead|comments?|replies|disqus|related|share|social|subscribe|newsletter|login|search)(?=$|[\s_-])", re.I)


@lru_cache(maxsize=1 << 16)
def _key(above: int, name: str) -> int:
    """A number for an element's whole path, from that of the path above it."""
    return _number(f"{above}/{name}")


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Element:
    """An open element; ``outer`` is the nearest one around it that is not part of a line of text."""

    __slots__ = ("tag", "parent", "outer", "key", "article", "furniture", "surely")

    def __init__(self, tag: str, name: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        self.outer = outer = parent and (parent.outer if parent.tag in INLINE else parent)
        if tag in INLINE:
            return
        self.key = _key(outer.key if outer else 0, f"{tag}.{name}" if name else tag)
        self.article = tag in ARTICLE or bool(outer and outer.article)
        # Around an article only whole names count: "comments" does, "with-sidebar" does not.
        self.surely = bool(outer and outer.surely) or tag in AROUND_ARTICLE or any(map(FURNITURE_NAMES.fullmatch, name.split()))
        if self.article and not (outer and outer.article):
            self.furniture = self.surely
        else:
            declared = tag in FURNITURE or bool(name and FURNITURE_NAMES.search(name))
            # An article's header is part of it.
            self.furniture = bool(outer and outer.furniture) or declared and not (self.article and tag == "header")

    def path(self) -> Iterator[Element]:
        """This element and those around it, from the inside out."""
        element = self
        while element:
            yield element
            element = element.outer


Block = tuple[Element | None, str]


def blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order, each with the innermost element around it.

    White space inside a block is one space. Unclosed elements end with their parent.
    """
    out: list[Block] = []
    top: Element | None = None
    words: list[str] = []

    def close() -> None:
        text = " ".join(entities.unescape("".join(words)).split())
        if text:
            out.append((top.outer if top and top.tag in INLINE else top, text))
        words.clear()

    page = page or ""
    tokens = TOKEN.finditer(page)
    while token := next(tokens, None):
        ending, tag, attributes = token.group(1), token.group(2), token.group(3)
        if tag is None:
            piece = token.group()
            if not piece.startswith(("<!", "<?")):
                words.append(piece)
            continue
        tag = tag.lower()
        if tag == "br":
            words.append("\n")
        elif tag in VOID:
            continue
        elif tag in RAW:
            if not ending and not attributes.endswith("/"):
                # Whatever looks like a tag in there is none; without an end tag it takes the rest of the page.
                end = RAW_END[tag].search(page, token.end())
                tokens = TOKEN.finditer(page, end.start() if end else len(page))
        else:
            if tag not in INLINE:
                close()
            if ending:
                found = top
                while found and found.tag != tag:
                    found = found.parent
                top = found.parent if found else top
            else:
                if tag in ("p", "li"):  # these end the one before them
                    before = top.outer if top and top.tag in INLINE else top
                    if before and before.tag == tag:
                        top = before.parent
                top = Element(tag, " ".join(NAMED.findall(attributes)) if attributes else "", top)
    close()
    return out


def main_text(page: str | None, cut: frozenset[int]) -> str:
    """The page's text without declared furniture and without the branches in ``cut``."""
    return " ".join(
        text for element, text in blocks(page)
        if not element or not element.furniture and not any(e.key in cut and e.tag not in HEADINGS for e in element.path()))


def page_nodes(page: str | None) -> tuple[int, dict[int, int], dict[int, int]]:
    """Hashes of a page's text, of the texts in each path, and of the elements in each path that has any."""
    content, inside, met = defaultdict(int), defaultdict(int), set()
    found = blocks(page)
    for element, text in found:
        if element:
            own = _number(text)
            for e in element.path():  # texts and elements in order, as one number
                content[e.key] = (content[e.key] * 1_000_003 + own) & (1 << 63) - 1
                if e.outer and e not in met:
                    met.add(e)
                    inside[e.outer.key] = (inside[e.outer.key] * 1_000_003 + e.key) & (1 << 63) - 1
    return _number("\n".join(text for _, text in found)), content, inside


def style_tree(pages: DataFrame, threshold: float = 0.6, min_pages: int = 30) -> DataFrame:
    """Per ``host`` the branches to ``cut``: paths with an importance under ``threshold``.

    ``pages`` has ``host`` and ``html``. The entropy of what a node holds over the pages that have it
    is divided by its largest possible value, that of a node which never repeats. Pages of
    a host with the same text count once, since copies say nothing about what repeats from page to
    page. Nodes on fewer than ``min_pages`` pages are not judged, and hosts without a judged node have no
    row; a host where nothing repeats has an empty one. The row with a null host is for them: there
    each host counts once for everything that it shows, so only what many hosts have in common is cut.
    """

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for host, page in zip(rows["host"], rows["html"]):
                whole, content, inside = page_nodes(page)
                out += [(host, whole, path, False, number) for path, number in content.items()]
                out += [(host, whole, path, True, number) for path, number in inside.items()]
            yield pd.DataFrame(out, columns=["host", "page", "path", "elements", "held"])

    node = ["host", "path", "elements"]
    seen = stored(
        pages.select("host", "html").mapInPandas(nodes, "host string, page long, path long, elements boolean, held long").distinct()
        .groupBy(*node, "held").count(), "page_nodes")
    everywhere = seen.groupBy("path", "elements", "held").agg(F.count("*").alias("count")).withColumn("host", F.lit(None).cast("string"))
    n = F.sum("count")
    entropy = F.try_divide(F.log(n) - F.sum(F.col("count") * F.log("count")) / n, F.log(n))
    judged = seen.filter("host is not null").unionByName(everywhere).groupBy(*node).agg(n.alias("n"), entropy.alias("entropy")).filter(F.col("n") >= min_pages)
    content, elements = (F.max(F.when(F.col("elements") == of, F.col("entropy"))) for of in (False, True))
    importance = F.coalesce((1 - PRESENTATION) * content + PRESENTATION * elements, content)
    return judged.groupBy("host", "path").agg(importance.alias("importance")).groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(F.col("importance") < threshold, F.col("path")))).alias("cut"))


def extract_text(pages: DataFrame, threshold: float = 0.6, min_pages: int = 30) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text; empty for null, empty or textless pages.

    ``pages`` has ``url`` and ``html``; other columns pass through. Pages without a readable host
    and pages of hosts without a tree of their own use the tree of all hosts.
    """
    hosted = pages.withColumn("__host", F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1)), F.lit("")))
    tree = style_tree(hosted.select(F.col("__host").alias("host"), "html"), threshold, min_pages)
    tree = stored(tree, "style_tree")
    common = tree.filter("host is null").select("cut").first()
    shared = frozenset(common[0] if common else ())
    kept = [f for f in pages.schema if f.name not in ("html", "text")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["text string"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text = [main_text(page, shared if cut is None else frozenset(cut)) for page, cut in zip(rows["html"], rows["__cut"])]
            yield rows[[f.name for f in kept]].assign(text=text)

    own = tree.filter("host is not null").select(F.col("host").alias("__host"), F.col("cut").alias("__cut"))
    return hosted.join(own, "__host", "left").select(*[f.name for f in kept], "html", "__cut").mapInPandas(extract, schema)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
