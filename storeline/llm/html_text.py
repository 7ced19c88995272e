"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree whose nodes are paths of elements
with their classes. A branch that looks and reads the same on most pages is a
template: the entropy of what stands in it, over the host's pages, is low. Such
branches are removed from every page. A branch whose element or class says that
it is navigation, an advert, a form, comments and the like must also hold the
main text to stay, as a page's layout often bears such names too. Text counts a
tenth for every such branch around it, so long comments beside an article don't
pass for the main text, while an article within such a layout does.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import add_columns, slices, texts
from storeline.session import checkpoint_root

# A tag's attributes; a quoted value may hold ">". What is not closed runs to
# the end of the page, so every page is read in one pass.
INSIDE = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+(?:>|\Z)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|title|svg)\b" + INSIDE + r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)(" + INSIDE + r")"
    r"|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
MOST_DEPTH = 64  # deeper elements count as part of the branch above them
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mrow ms msqrt msub msup mtext semantics annotation".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of the left kind ends an open one of the right kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
SCOPES = frozenset("ul ol dl table tbody thead tfoot article section div body select".split())
# Elements, roles and words in classes and ids that often mark what is not main text.
ASIDE_TAGS = frozenset("nav footer aside form head button select menu dialog object".split())
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog form menu".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adv|advert\w*|banner\w*|sponsor\w*|promo\w*|sidebar\w*|menu\w*|nav|navbar|navigation|"
    r"breadcrumbs?|footer|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|comments?|"
    r"commentlist|disqus|respond|repl(?:y|ies)|share|sharing|social|related|recommended|newsletter|subscribe|signup|"
    r"login|search|widget\w*|toolbar|pagination|pager|copyright|skip)(?:$|[\s_-])", re.I)
# Headers are the site's outside an article, and hold the title inside it.
HEADER_WORDS = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
# Names that tell what a page has or allows, not what the element is.
STATES = re.compile(r"\b(?:has|with|no)-\w+|\b\w+-(?:open|closed|enabled|disabled)\b", re.I)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
MAIN_TAGS = frozenset(("article", "main"))
MARKED_SHARE = 0.5  # of a page's text that a marked branch must hold
NODE = {"host": pa.string(), "page": pa.int64(), "branch": pa.string(), "content": pa.int64(), "looks": pa.int64(),
        "chars": pa.int64(), "whole": pa.int64()}
MARK = "!"  # begins a presentation in a path that is marked so


@lru_cache(maxsize=4096)
def look_of(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's presentation (its tag with class and id, digits aside),
    whether it looks like something other than main text, and like a header."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    words = f"{found.get('class', '')} {found.get('id', '')}".strip()
    role = STATES.sub(" ", words)
    hidden = "hidden" in found or found.get("aria-hidden") == "true" \
        or re.search(r"display\s*:\s*none", found.get("style", ""), re.I)
    aside = (tag in ASIDE_TAGS or bool(hidden) or found.get("role", "").lower() in ASIDE_ROLES
             or tag not in ("html", "body") and bool(ASIDE_WORDS.search(role)))
    return tag + "".join(f".{w}" for w in re.sub(r"\d+", "0", words).split()), aside, (
        tag == "header" or tag not in ("html", "body") and bool(HEADER_WORDS.search(role)))


def blocks(page: str) -> list[tuple[str, str]]:
    """The page's blocks of text in order: path of presentations, and the text
    with one space for white space."""
    out: list[tuple[str, str]] = []
    stack = [("", "", False)]  # tag, path, in the article
    run: list[str] = []

    def close_block() -> None:
        if run:
            if text := " ".join("".join(run).split()):
                out.append((stack[-1][1], text))
            run.clear()

    end = 0
    for m in TOKEN.finditer(page):
        if m.start() > end:
            piece = page[end:m.start()]
            run.append(html.unescape(piece) if "&" in piece else piece)
        end = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            continue
        if tag == "br":
            run.append("\n")
            continue
        close_block()
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            if stack[-1][0] == "p":  # a paragraph ends where the next block begins
                stack.pop()
            if ended := ENDS.get(tag):
                depth = len(stack) - 1
                while depth > 0 and stack[depth][0] not in ended and stack[depth][0] not in SCOPES:
                    depth -= 1
                if depth > 0 and stack[depth][0] in ended:
                    while depth > 1 and stack[depth - 1][0] in ended:
                        depth -= 1
                    del stack[depth:]
            _, path, inside = stack[-1]
            look, marked, header = look_of(tag, m[4])
            marked = marked or header and not inside
            if len(stack) <= MOST_DEPTH:
                path = f"{path}/{MARK * marked}{look}"
            stack.append((tag, path, inside or tag in MAIN_TAGS))
    if end < len(page):
        run.append(html.unescape(page[end:]))
    close_block()
    return out


def digest(parts: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts)) >> 1


def branches(path: str) -> list[str]:
    """The path and all that lead to it."""
    cuts = [m.start() for m in re.finditer("/", path)][1:]
    return [path[:c] for c in cuts] + [path]


def weight_of(path: str, block: str) -> int:
    """A block's length, a tenth for each marked branch around it."""
    return len(block) * 10 ** (6 - min(path.count("/" + MARK), 6))


def marked_branches(path: str) -> list[str]:
    return [b for b in branches(path) if b[b.rindex("/") + 1:].startswith(MARK)]


def main_blocks(found: list[tuple[str, str]], removed: set[str], kept: set[str]) -> list[str]:
    """The page's blocks outside ``removed`` branches. A marked branch that no
    other page has is judged by its share of this page's text."""
    held: dict[str, int] = {}
    for path, block in found:
        for branch in marked_branches(path):
            held[branch] = held.get(branch, 0) + weight_of(path, block)
    whole = sum(weight_of(*both) for both in found)
    removed = removed | {b for b, n in held.items() if b not in kept and n < MARKED_SHARE * whole}
    return [block for path, block in found if removed.isdisjoint(branches(path))]


def template_branches(pages: DataFrame, host: Column, page: str = "html", least: float = 0.2,
                      weight: float = 0.9, most: float = MARKED_SHARE) -> DataFrame:
    """For each ``host`` the ``removed`` branches, which are of low importance,
    and the marked ones to be ``kept``. Branches of a single page are in neither
    list, so random names don't lengthen them.

    A branch's importance is the entropy over the host's pages of its content
    and of its presentation (the elements in it), the larger of the two, as a
    share of the most that so many pages could have. A host with few pages says
    little, so that importance counts as much as it has pages, and ``weight``
    pages of full importance are added. Below ``least`` a branch is a template.
    One marked as something other than main text is weighed by its share of the
    text on its pages, and must reach ``most``. With these numbers a branch that
    is the same on four different pages is a template.
    """
    def style_nodes(batches):
        for batch in slices(batches):
            rows = []
            for name, text in zip(batch.column("host").to_pylist(), texts(batch.column("page"))):
                held: dict[str, tuple[list, list]] = {}
                chars: dict[str, int] = {}
                found = blocks(text)
                for path, block in found:
                    for branch in branches(path):
                        content, looks = held.setdefault(branch, ([], []))
                        content.append(block)
                        looks.append(path)
                        chars[branch] = chars.get(branch, 0) + weight_of(path, block)
                whole = sum(weight_of(*both) for both in found)
                key = digest(part for both in found for part in both)
                rows += [(name, key, branch, digest(content), digest(looks), chars[branch], whole)
                         for branch, (content, looks) in held.items()]
            columns = zip(*rows) if rows else ((),) * len(NODE)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODE.values())], names=list(NODE))

    nodes = (pages.select(host.alias("host"), F.col(page).alias("page"))
             .mapInArrow(style_nodes, "host string, page long, branch string, content long, looks long, "
                                      "chars long, whole long"))
    # A page that is stored many times says no more about its host than once.
    nodes = nodes.dropDuplicates(["host", "branch", "page"])
    kinds = F.posexplode(F.array("content", "looks")).alias("kind", "hash")
    shares = nodes.select("host", "branch", "chars", "whole", kinds).groupBy("host", "branch", "kind", "hash").agg(
        F.count("*").alias("n"), F.sum(F.col("chars").cast("double")).alias("chars"), F.sum(F.col("whole").cast("double")).alias("whole"))
    entropy = shares.groupBy("host", "branch", "kind").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("spent"),
        (F.sum("chars") / F.sum("whole")).alias("share"))
    importance = F.when(F.col("pages") > 1, 1 - F.col("spent") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    nodes = entropy.groupBy("host", "branch").agg(
        F.max("pages").alias("pages"), F.max(importance).alias("importance"), F.max("share").alias("share"))
    worth = (F.col("importance") * F.col("pages") + weight) / (F.col("pages") + weight)
    marked = F.col("branch").rlike(f"/{MARK}[^/]*$")
    low = (worth < least) | marked & (worth * F.col("share") < most)
    return nodes.where("pages > 1").where(low | marked).groupBy("host").agg(
        F.collect_list(F.when(low, F.col("branch"))).alias("removed"), F.collect_list(F.when(~low, F.col("branch"))).alias("kept"))


def unused(name: str, df: DataFrame) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def extract_main_text(pages: DataFrame, page: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page and its length ``n_chars``.

    Character references are decoded, white space within a block is one space
    and so is the end of a block. Broken markup is read as far as it goes; a
    null page or one without main text gives the empty text. Pages without a
    url count as one host.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    templates = template_branches(pages, host, page).checkpoint()
    if templates.count() <= 10_000:  # few hosts: their lists go to every executor
        templates = F.broadcast(templates)
    names = [unused(n, pages) for n in ("_host", "_removed", "_kept")]
    joined = pages.withColumn(names[0], host).join(templates.toDF(*names), names[0], "left")

    def run(batch: pa.RecordBatch) -> list:
        lists = (batch.column(n).to_pylist() for n in names[1:])
        out = [" ".join(main_blocks(blocks(source), set(removed or ()), set(kept or ())))
               for source, removed, kept in zip(texts(batch.column(page)), *lists)]
        return [out, [len(t) for t in out]]

    return add_columns(joined, f"`{text}` string, n_chars long", run).drop(*names)
