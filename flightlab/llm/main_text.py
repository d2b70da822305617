"""Main text of web pages, by a style tree of each site.

Elements whose tag, role or name says that they are page furniture are left out first. Then the pages
of one host are laid over each other: elements with the same path of tags and class names are one
node of the site's tree. A node is important if both its words and its layout differ from page to page;
notices repeat their words and menus their layout, so these have an entropy near 0. Branches of low
importance are cut from every page, and the rest is its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.common import among, map_slices, read_table, save_and_reread

# A branch below this importance is cut, once the site shows it on enough pages.
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 5

# Stands for the page itself among the contents of a branch; its count is the branch's pages.
PAGE = 0

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][a-zA-Z0-9-]*)"""
                 r"""([^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*)>|/?[a-zA-Z][^>]*(?:>|\Z))""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

# Elements whose content is no text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "object", "math", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line; they neither end a block of text nor become nodes of the tree.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "dt", "dd", "figcaption", "tr", "td", "th"}
# Opening one of these ends an open one of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}

FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu"}
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|side|footer|masthead|header|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|"
    r"signup|login|share|sharing|social|comments?|commentlist|disqus|replies|reply|respond|related|recommended|pagination|"
    r"pager|widget|toolbar|skip)(?=$|[\s_-])", re.I)
MAIN = {"article", "main"}

# "has-sidebar" says something about the page around the sidebar, as does "content-sidebar-wrap".
ABOUT = re.compile(r"(?:has|have|no|not|with|without)[_-]", re.I)
WRAPPER = re.compile(r"[_-](?:wrap|wrapper|container|layout|grid|row|area|inner|outer)$", re.I)

# Browsers nest no deeper either; further elements become neighbours.
DEEPEST = 512


def _names_furniture(names: str) -> bool:
    """Whether a class or id attribute says that the element itself is page furniture.

    A wrapper counts by its first word only.
    """
    for name in names.split():
        wrapper = WRAPPER.search(name)
        if not ABOUT.match(name) and FURNITURE_NAME.search(re.split("[_-]", name)[0] if wrapper else name):
            return True
    return False


class Node:
    __slots__ = ("tag", "path", "furniture", "main")

    def __init__(self, tag: str, path: str, furniture: bool, main: str | None):
        self.tag, self.path, self.furniture, self.main = tag, path, furniture, main


def _open(tag: str, attributes: str, parent: Node, by_name: bool) -> Node:
    names, furniture = "", tag in FURNITURE_TAGS or tag == "header" and not parent.main
    if attributes:
        for m in ATTRIBUTE.finditer(attributes):
            key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
            if key in ("class", "id"):
                names += "." + re.sub(r"\d+", "0", value)
                furniture |= _names_furniture(value) and tag not in ("html", "body", "main") \
                    and not (tag in ("article", "header", "h1") and re.search(r"header", value, re.I) and parent.main)
            elif key == "role":
                furniture |= value.lower() in FURNITURE_ROLES
            else:
                furniture |= key == "hidden" or "display:none" in value.replace(" ", "").lower()
    furniture = by_name and (furniture or parent.furniture)
    return Node(tag, f"{parent.path}/{tag}{names}", furniture, parent.main or (tag if tag in MAIN and not furniture else None))


def blocks(page: str, by_name: bool = True) -> Iterator[tuple[Node, str]]:
    """Text blocks of a page in order, each with the element that holds it.

    Without `by_name`, no element counts as furniture for its tag, role or name.
    """
    root = Node("", "", False, None)
    stack, text, at = [root], [], 0

    def flush():
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        return block

    while m := TAG.search(page, at):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br" or tag in ("td", "th"):
            text.append(" ")
            continue
        if text and (block := flush()):
            yield stack[-1], block
        if m[1]:
            if any(n.tag == tag for n in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag in RAW:
            if not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag not in VOID:
            closes = SELF_CLOSING.get(tag) or ({"p"} if tag not in TEXT_BLOCKS or tag[0] == "h" else ())
            if stack[-1].tag in closes:
                stack.pop()
            if len(stack) > DEEPEST:
                stack.pop()
            stack.append(_open(tag, m[3], stack[-1], by_name))
    text.append(page[at:])
    if block := flush():
        yield stack[-1], block


def branches(node: Node) -> list[str]:
    """Paths of the containers around a text, outermost first; text blocks and main parts are never cut."""
    steps = node.path.split("/")[1:]
    out, path = [], ""
    for step in steps:
        path += "/" + step
        if step.partition(".")[0] not in TEXT_BLOCKS | MAIN | {"html", "body"}:
            out.append(path)
    return out


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def main_text(page: str, cut: frozenset = frozenset(), by_name: bool = True) -> str:
    """Blocks outside furniture and outside the site's cut branches, joined by empty lines.

    If a page marks its article or main part, only the one with more text counts. Where the cut branches
    hold all of what counts, that stays, beside whatever else is outside them.
    """
    known: dict[str, bool] = {}
    found = []
    for node, block in blocks(page, by_name):
        if node.furniture:
            continue
        if cut and node.path not in known:
            known[node.path] = any(_key(b) in cut for b in branches(node))
        found.append((node.main, block, known.get(node.path, False)))
    marked = {p: sum(len(block) for main, block, _ in found if main == p) for p in ("article", "main")}
    part = max(marked, key=marked.get) if any(marked.values()) else None
    kept = [block for main, block, gone in found if main == part and not gone]
    return "\n\n".join(kept or [block for main, block, gone in found if main == part or not gone])


def host(url: Column) -> Column:
    """The host of a URL in lower case; null and unreadable URLs share the empty host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _page_contents(found: list[tuple[Node, str]]) -> list[tuple[int, int, bool]]:
    """(branch, content, layout) of a page: each branch's texts, and one key for the order of elements in it.

    Main parts, single texts, and branches with over half of the page's text have no layout key: only their words count.
    """
    out: set[tuple[int, int, bool]] = set()
    keys: dict[str, list[int]] = {}
    layouts: dict[int, int] = {}
    sizes: dict[int, tuple[int, int]] = {}
    for node, block in found:
        if node.path not in keys:
            keys[node.path] = [_key(b) for b in branches(node)]
        content, element = _key(block), _key(node.path)
        for branch in keys[node.path]:
            out.update(((branch, PAGE, False), (branch, content, False)))
            if not node.main:
                layouts[branch] = (layouts.get(branch, 0) * 1_000_003 + element) % (1 << 63)
                texts, size = sizes.get(branch, (0, 0))
                sizes[branch] = texts + 1, size + len(block)
    half = sum(len(block) for _, block in found) / 2
    return sorted(out | {(branch, layout, True) for branch, layout in layouts.items()
                         if sizes[branch][0] > 1 and sizes[branch][1] <= half})


def _contents(by_name: bool):
    def work(batch: pa.RecordBatch) -> dict:
        pages, contents = [], []
        for page in batch.column(1).to_pylist():
            found = [(node, block) for node, block in blocks(page or "", by_name) if not node.furniture]
            pages.append(_key("\n".join(f"{node.path}\t{block}" for node, block in found)))
            contents.append([dict(zip(("branch", "content", "layout"), c)) for c in _page_contents(found)])
        return {"host": batch.column(0), "page": pages, "contents": contents}
    return work


def unimportant_branches(pages: DataFrame, by_name: bool = True) -> DataFrame:
    """(host, cut): per site, keys of the branches whose words or layout repeat over its pages.

    In a site's tree, a content found on d of the m pages that show its branch has importance
    1 - log(d) / log(m): 1 if it is unique, 0 if every page has it. The words of a branch have the mean over
    all of them, its layouts likewise, and the branch has the product of the two. Pages that say the same
    outside furniture count as one, so copies of a page do not make its branches look repeated. `pages` has
    columns host and html.
    """
    contents = (map_slices(pages, "host string, page long, contents array<struct<branch:long,content:long,layout:boolean>>",
                           lambda: _contents(by_name))
                .dropDuplicates(["host", "page"]).select("host", F.inline("contents")))
    shown = contents.groupBy("host", "branch", "content", "layout").agg(F.count("*").alias("d"))
    layout = F.col("layout")
    words = ~layout & (F.col("content") != PAGE)
    nodes = shown.groupBy("host", "branch").agg(
        F.max(F.when(~layout & ~words, F.col("d"))).alias("pages"),
        *[F.sum(F.when(kind, value)).alias(name) for kind, prefix in ((words, "word"), (layout, "layout"))
          for name, value in ((f"{prefix}_places", F.col("d")), (f"{prefix}_known", F.col("d") * F.log("d")))])
    importance = 1 - F.col("word_known") / F.col("word_places") / F.log("pages")
    # Pages on which the branch holds most of the text say nothing about its layout.
    laid_out = F.when(F.col("layout_places") * 2 > F.col("pages"),
                      1 - F.col("layout_known") / F.col("layout_places") / F.log("layout_places")).otherwise(1)
    return (nodes.where((F.col("pages") >= LEAST_PAGES) & (importance * laid_out < LEAST_IMPORTANCE))
            .groupBy("host").agg(F.collect_set("branch").alias("cut")))


def extract_main_text(pages: DataFrame, by_name: bool = True) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A null or empty page has the empty text; pages without a readable URL count as one
    site; repeated rows give equal texts. Other columns are ignored. Without `by_name`, the site's tree alone
    decides what is furniture.
    """
    sited = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    cut = save_and_reread(unimportant_branches(sited.select("host", "html"), by_name), "site-branches")

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            texts = [main_text(page or "", frozenset(c or ()), by_name) for page, c in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}
        return work

    return map_slices(among(sited, cut, "host", "left").select("page_id", "url", "html", "cut"),
                      "page_id long, url string, text string, n_chars long", start)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
