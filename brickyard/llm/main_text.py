"""Main text of web pages: site templates are counted and removed.

Menus, notices and footers repeat on many pages of a host; articles do not.  Every subtree of
a page that stands beside its main content is hashed, with its tags, classes and text.  Spark
counts per host beside how many different texts each one stands, and subtrees that stand on
many of the host's pages are deleted.  Copies of one page count once, so they never make its
article a template.  On small hosts nothing repeats often enough, so elements that say what
they are, by their tag, role or class, go as well.  Those that wrap the page's article stay, and
their children are judged one by one.  In an article, some of these names also mark its own parts;
there running text goes only if most of it is links.

The number of pages that make a template is the same for hosts of every size.  Each page is
joined with those of its own subtrees that are templates, so no list per host is ever built.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.frames import in_small_batches, unused
from brickyard.llm.urls import host_of
from brickyard.session import materialize

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in
        ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg")}

_BITS = 2 ** 63 - 1

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never belong to the running text of an article.
BESIDE = frozenset("head nav footer aside button select dialog menu object canvas".split())
#: Elements that hold the main content, and those that only hold it among other things.
MAIN = frozenset(["article", "main"])
PAGE = frozenset(["html", "body"]) | MAIN
#: Elements inside a line of text; all others end a block of it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Text of an article stands in these, so they are never taken for a template inside one.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li td th dt dd figcaption".split())
#: Running text; menus rarely stand in these.
PROSE = frozenset(["p", "pre", "blockquote"])
#: Words in a class, id or role that name something beside the article.
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup "
    "promo promoted promotion related share sharing sidebar social sponsor sponsored subscribe".split())
#: Those that parts of an article carry as well.
ALSO_ARTICLE = frozenset("notice promotion related share sharing social".split())
#: What an open element of the first kind is closed by.
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                            "header hr main nav ol p pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}


class Element:
    __slots__ = ("tag", "parent", "place", "apart", "beside", "main", "text", "length", "pieces", "digest",
                 "holds_main", "depth", "block", "link", "linked", "maybe_article")

    def __init__(self, tag: str, attributes: str, parent: Element | None, place: int = -1,
                 wraps: bool = False):
        self.tag, self.parent, self.place = tag, parent, place
        self.main = tag in MAIN or parent is not None and parent.main
        self.apart = parent is not None and parent.apart or tag in BESIDE or tag == "header" and not self.main
        self.depth = 0 if parent is None else parent.depth + 1
        self.block = parent.block if tag in INLINE else self
        self.link, self.linked = tag == "a" or parent is not None and parent.link, 0
        outside = self.apart or parent is not None and parent.beside
        names = frozenset() if wraps or outside or tag in PAGE else self._names_beside(attributes)
        self.beside = outside or not wraps and tag == "form" or bool(names)
        self.maybe_article = self.main and tag != "form" and bool(names) and names <= ALSO_ARTICLE
        self.text, self.length = tag in TEXT, 0
        self.holds_main = tag in PAGE
        self.pieces, self.digest = [tag, attributes], 0

    @staticmethod
    def _names_beside(attributes: str) -> frozenset[str]:
        return frozenset() if "=" not in attributes else BESIDE_NAMES.intersection(
            name for m in _NAME.finditer(attributes)
            for name in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower()))

    def close(self) -> None:
        """Hash the subtree and pass on to the parent what it holds."""
        self.digest = xxhash.xxh64_intdigest("\0".join(self.pieces).encode("utf-8", "replace")) >> 1
        if self.parent is not None:
            self.parent.pieces.append(str(self.digest))
            self.parent.text |= self.text
            self.parent.length += self.length
            self.parent.linked += self.linked
            self.parent.holds_main |= self.holds_main
        self.pieces = []


def _hidden_article(blocks: list[tuple[Element, str]], elements: list[Element], tag: str) -> Element | None:
    """The page's ``tag`` element if names or forms around it hide every one it has.

    An article is the page's own only if it is longer than the running text that is left beside
    it; else it is a comment or a teaser.  A form that holds most of a page without article and
    main elements counts as one.
    """
    found = [e for e in elements if e.tag == tag and not e.apart]
    if not found or not all(e.beside for e in found):
        return None
    best = max(found, key=lambda e: e.length)
    if tag == "main":
        return best
    if tag == "form":
        whole = sum(e.length for e in elements if e.parent.parent is None)
        return best if best.length * 2 > whole and not any(e.tag in MAIN for e in elements) else None
    left = sum(len(text) for e, text in blocks if e.tag in PROSE and (e.main or not best.parent.main))
    return best if best.length > left else None


def parse_page(html: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """The text blocks of a page, each with its innermost element that is not inline, and all
    elements.  The page is read again where an element that wraps its article had hidden it."""
    wraps: set[int] = set()
    blocks, elements = _parse(html, wraps)
    wraps |= {e.place for e in elements if e.maybe_article and e.text and 2 * e.linked < e.length}
    if wraps:
        blocks, elements = _parse(html, wraps)
    for tag in ("main", "article", "form"):
        around = _hidden_article(blocks, elements, tag)
        if around is not None:
            while around is not None:
                wraps.add(around.place)
                around = around.parent
            blocks, elements = _parse(html, wraps)
    return blocks, elements


def _parse(html: str, wraps: set[int]) -> tuple[list[tuple[Element, str]], list[Element]]:
    """``parse_page`` with the places of elements that neither name nor form tag removes.  Broken
    markup never fails: end tags without a start are ignored, and open elements end with their
    parent."""
    root = Element("html", "", None)
    stack, elements, blocks, line = [root], [], [], []
    still_open: Counter[str] = Counter()

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append((stack[-1].block, text))

    def say(text: str) -> None:
        if text:
            stack[-1].pieces.append(text)
            stack[-1].length += len(text)
            stack[-1].linked += len(text) * stack[-1].link
            if not stack[-1].beside:
                line.append(text)

    def pop(to: int) -> None:
        while len(stack) > to:
            still_open[stack[-1].tag] -= 1
            stack.pop().close()

    at = 0
    while tag := _TAG.search(html, at):
        say(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            line.append(" ")
        if tag[1]:
            if still_open[name] > 0:
                pop(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name))
        elif name in _RAW:
            raw = _RAW[name].search(html, at)
            at = raw.end() if raw else len(html)
        elif name not in VOID and name != "html":
            if name in CLOSED_BY.get(stack[-1].block.tag, ()):
                pop(stack[-1].block.depth)
            stack.append(Element(name, tag[3], stack[-1], len(elements), len(elements) in wraps))
            still_open[name] += 1
            elements.append(stack[-1])
    say(html[at:])
    end_block()
    pop(0)
    return blocks, elements


def _may_repeat(element: Element) -> bool:
    """Templates are blocks beside the main content, or in it but without its text; parts of
    one that is named as such are gone with the whole."""
    return (element.tag not in INLINE and not element.holds_main
            and not (element.main and element.text)
            and not (element.parent is not None and element.parent.beside))


def page_subtrees(html: str) -> list[dict[str, int]]:
    """The subtrees of a page that may be templates, each with a hash of the text around it."""
    blocks, elements = parse_page(html)
    held = [0] * (len(elements) + 1)  # The last is the root's, whose place is -1.
    for element, text in blocks:
        held[element.place] += xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    for element in reversed(elements):  # Parents come before their children.
        held[element.parent.place] += held[element.place]
    around = {e.digest: held[-1] - held[e.place] & _BITS for e in elements if _may_repeat(e)}
    return [{"subtree": s, "around": a} for s, a in around.items()]


def text_blocks(html: str | None) -> dict:
    """The text blocks of a page, and the tree of its subtrees that may be templates.

    ``inside`` is a subtree's place in that tree, or -1: for a block the smallest around it, for a
    subtree the next larger one."""
    blocks, elements = parse_page(html or "")
    tree, place = [], {-1: -1}
    for element in elements:
        place[element.place] = outer = place[element.parent.place]
        if _may_repeat(element):
            place[element.place] = len(tree)
            tree.append({"subtree": element.digest, "inside": outer})
    return {"blocks": [{"text": text, "inside": place[element.place]} for element, text in blocks], "tree": tree}


def kept_text(page: dict, templates: list[int] | None) -> str:
    """The blocks that stand in none of the templates, with an empty line between them."""
    known, gone = frozenset(templates or ()), []
    for node in page["tree"]:
        gone.append(node["subtree"] in known or node["inside"] >= 0 and gone[node["inside"]])
    gone.append(False)  # Blocks at -1 are in no subtree.
    return "\n\n".join(block["text"] for block in page["blocks"] if not gone[block["inside"]])


def page_templates(pages: DataFrame, url_col: str, html_col: str, min_pages: int) -> DataFrame:
    """``(host, page, templates)``: the subtrees of a page that many pages of its host share.
    ``page`` is the MD5 of the html."""
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"subtree": pa.int64(), "around": pa.int64()}))
        for batch in batches:
            found = [page_subtrees(html) for html in batch.column("html").to_pylist()]
            yield pa.record_batch({"host": batch.column("host"), "page": batch.column("page"),
                                   "subtrees": pa.array(found, kind)})

    html = F.col(html_col).cast("string")
    known = pages.select(host_of(F.col(url_col)).alias("host"), F.md5(html).alias("page"), html.alias("html"))
    rows = materialize(known.filter("html is not null").mapInArrow(
        subtrees, "host string, page string, subtrees array<struct<subtree: bigint, around: bigint>>"), "subtrees")
    templates = (rows.select("host", F.inline("subtrees")).distinct().groupBy("host", "subtree")
                 .agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= min_pages).drop("pages"))
    each = rows.select("host", "page", F.explode("subtrees.subtree").alias("subtree"))
    # Both sides grow with the pages, so they are merged and never broadcast, at any size.
    return (each.join(templates.hint("merge"), ["host", "subtree"])
            .groupBy("host", "page").agg(F.collect_set("subtree").alias("templates")))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      min_pages: int = 5) -> DataFrame:
    """``pages`` with the column ``text``: the main text, its blocks in page order with an
    empty line between them.

    White space in a block becomes one blank and character references are decoded.  The text
    is empty for null or empty html and for pages without any.  A subtree is a template from
    ``min_pages`` pages of its host on, where pages with the same text around it are one;
    paragraphs and headings inside an article or main element never are.  Pages without a host
    form one together.  The added name gets an underscore where ``pages`` has it already.
    """
    templates = materialize(page_templates(in_small_batches(pages), url_col, html_col, min_pages), "templates")
    host, page, found, blocks, text = (unused(pages, c) for c in ("_host", "_page", "_templates", "_blocks", "text"))

    @F.arrow_udf("blocks array<struct<text: string, inside: int>>, tree array<struct<subtree: bigint, inside: int>>")
    def split(html: pa.Array) -> pa.Array:
        node = pa.list_(pa.struct({"subtree": pa.int64(), "inside": pa.int32()}))
        block = pa.list_(pa.struct({"text": pa.string(), "inside": pa.int32()}))
        return pa.array([text_blocks(x) for x in html.to_pylist()], pa.struct({"blocks": block, "tree": node}))

    @F.arrow_udf("string")
    def join_kept(parts: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([kept_text(page, gone) for page, gone in
                         zip(parts.to_pylist(), templates.to_pylist(), strict=True)], pa.string())

    templates = templates.select(F.col("host").alias(host), F.col("page").alias(page), F.col("templates").alias(found))
    html = F.col(html_col).cast("string")
    # Pages are split ahead of the join, so that it moves their text and not their markup.
    parts = pages.withColumn(blocks, split(html)).withColumn("_at" + host, host_of(F.col(url_col))).withColumn(
        "_at" + page, F.md5(html))
    return (parts.join(templates.hint("merge"), (F.col("_at" + host) == F.col(host))
                       & (F.col("_at" + page) == F.col(page)), "left")
            .withColumn(text, join_kept(F.col(blocks), F.col(found)))
            .select(*[F.col(f"`{c}`") for c in pages.columns], text))
