"""Main text of web pages, from the container that the pages of a host agree on.

One page alone often misleads: a short article beside a long sidebar, or an
advert written like a paragraph.  Pages of one host share a template, though.
Each page scores its containers by the text they hold and votes for the best
one's path of tags and classes, with numbers generalised; every page of the
host is then extracted from the winning path.  A page that
lacks it falls back to its own best container.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches
from postwright.llm.tables import staged
from postwright.sources.tables import read_table

# A comment; a tag; a tag with an unpaired quote, or cut off by the end of the page; a declaration.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
# Each attribute with its whole value, so that words inside a value are never taken for attributes.
ATTRIBUTE = re.compile(r"""([^\s"'>/=][^\s>/=]*+)(?:\s*+=\s*+(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>"']+)))?""")
NAME_PARTS = re.compile(r"[^a-z0-9]+|(?<=[a-z])(?=[0-9])")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup, or no part of the page as it shows (annotations repeat a formula in another notation).
SKIPPED = frozenset("script style title textarea noscript template iframe svg annotation annotation-xml object select option".split())
# Of these, the ones that a slash before the end of the tag closes at once.
SELF_CLOSING = frozenset("svg annotation annotation-xml".split())
CONTAINERS = frozenset("html body main article section div td".split())
BLOCKS = CONTAINERS | frozenset("""address aside blockquote button center dd details dialog dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split())
# What an opening tag closes when it is still open, within the nearest element of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}

NOISE_TAGS = frozenset("nav footer aside form button dialog menu".split())
# Parts of class, id and role names of menus, adverts, notices, sidebars, forms and reader comments.
NOISE_NAMES = frozenset("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies copyright disqus footer form gdpr login masthead menu modal nav navbar
navigation newsletter notice pagination pager popup promo promoted promotion recommended related replies reply respond
search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget""".split())
# Parts that say where an element is or what it is made of.  A name of these and the above is noise; one with other words may
# also be a subject, as in "related-work", and then the links inside decide.
PLACE_NAMES = frozenset("""area bar block body bottom box btn button card cell center column container content div end entry fixed
global group head header inner item items left link links list main mobile module outer page panel post posts primary region right row
secondary section site sticky text title top unit wrap wrapper zone""".split())
# These hold the page itself, whatever their classes say.
NEVER_NOISE = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What holds the first of one of these on a page holds the article; later ones may be comments or related articles.
LANDMARKS = frozenset("main article h1".split())
PATH_LEVELS = 12
# Containers of the whole page, and how much other text one may show beside an article, as a share of it, to be extracted for what it adds.
PAGE_TAGS = frozenset(["", "html", "body"])
MOST_BESIDE = 0.3


class Container(NamedTuple):
    path: str
    parent: int
    depth: int
    tag: str


class Block(NamedTuple):
    container: int
    text: str
    link_chars: int
    heading: bool
    noise: bool


class Element(NamedTuple):
    tag: str
    container: int
    mark: int
    link: bool


def generalised(tag: str, names: dict[str, str]) -> str:
    """A tag with its classes, numbers replaced: pages of one template agree on it."""
    classes = sorted({re.sub(r"\d+", "#", c) for c in names.get("class", "").lower().split()})
    return ".".join([tag, *classes])


def is_noise(tag: str, names: dict[str, str], inside_article: bool) -> bool | None:
    """Whether an element looks like noise; None when its names may as well be about its subject."""
    if tag in NEVER_NOISE:
        return False
    if tag in NOISE_TAGS or tag == "header" and not inside_article or "hidden" in names or names.get("aria-hidden") == "true":
        return True
    # Sites make a heading's id from its text.
    keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    found = [[p for p in NAME_PARTS.split(name) if p and not p.isdigit()] for k in keys for name in names.get(k, "").lower().split()]
    found = [parts for parts in found if not NOISE_NAMES.isdisjoint(parts)]
    if not found:
        return False
    return True if any(NOISE_NAMES.union(PLACE_NAMES).issuperset(parts) for parts in found) else None


def noise_marks(parents: list[int], doubtful: set[int], landmarks: set[int], blocks: list[Block], marks: list[int]) -> list[bool]:
    """Which of the elements that look like noise are noise, or lie inside some; the first stands for the page.

    One that holds a landmark, or most of the page's running text, only wraps the article: what is inside is judged by itself.  Doubtful ones are noise if they hold more links than running text.
    """
    running, links = [0] * len(parents), [0] * len(parents)
    for b, mark in zip(blocks, marks, strict=True):
        running[mark] += max(0, len(b.text) - 2 * b.link_chars)
        links[mark] += b.link_chars
    wraps = [i in landmarks for i in range(len(parents))]
    for i in range(len(parents) - 1, 0, -1):
        running[parents[i]] += running[i]
        links[parents[i]] += links[i]
        wraps[parents[i]] |= wraps[i]
    noise = [False] * len(parents)
    for i in range(1, len(parents)):
        noise[i] = noise[parents[i]] or not wraps[i] and 2 * running[i] <= running[0] and (i not in doubtful or links[i] > running[i])
    return noise


def parse(page: str) -> tuple[list[Container], list[Block]]:
    """The containers and text blocks of a page, in page order; unclosed and misplaced tags are tolerated."""
    containers, blocks = [Container("", -1, 0, "")], []
    stack = [Element("", 0, 0, False)]
    # For each element that looks like noise, for each block and for the first element of each landmark tag: the nearest such element around it.
    parents, marks, landmarks, doubtful = [0], [], {}, set()
    text: list[str] = []
    links = 0

    def end_block() -> None:
        nonlocal links
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                heading = any(e.tag == "h1" for e in stack[-3:])
                blocks.append(Block(stack[-1].container, words, min(links, len(words)), heading, False))
                marks.append(stack[-1].mark)
            text.clear()
        links = 0

    def close(tags: set[str], within: set[str] | frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                if any(e.tag in BLOCKS for e in stack[i:]):
                    end_block()
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    at = 0
    while True:
        token = TOKEN.search(page, at)
        piece = page[at:token.start() if token else len(page)]
        if piece:
            text.append(piece)
            links += len(piece) if stack[-1].link else 0
        if not token:
            break
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        if not tag:
            continue
        if token[1] or token[4]:
            close({tag}, frozenset() if tag in BLOCKS else BLOCKS)
        elif tag in SELF_CLOSING and (token[3] or token[6] or "").endswith("/"):
            continue
        elif tag in SKIPPED:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            text.append("" if tag == "wbr" else " ")
            if tag == "hr":
                end_block()
        else:
            if tag in BLOCKS:
                close({"p"}, CONTAINERS | {"table", "button"})
                close(*CLOSES.get(tag, (set(), BLOCKS)))
                end_block()
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(token[3] or token[6] or "")}
            above = stack[-1]
            container = above.container
            if tag in CONTAINERS:
                parent = containers[container]
                path = ">".join([*parent.path.split(">")[1 - PATH_LEVELS:], generalised(tag, names)]).lstrip(">")
                containers.append(Container(path, container, parent.depth + 1, tag))
                container = len(containers) - 1
            mark = above.mark
            noise = is_noise(tag, names, any(e.tag in ("article", "main") for e in stack) if tag == "header" else False)
            if noise is not False:
                parents.append(mark)
                mark = len(parents) - 1
                if noise is None:
                    doubtful.add(mark)
            if tag in LANDMARKS:
                landmarks.setdefault(tag, mark)
            stack.append(Element(tag, container, mark, above.link or tag == "a"))
    end_block()
    noise = noise_marks(parents, doubtful, set(landmarks.values()), blocks, marks)
    return containers, [b._replace(noise=True) if noise[m] else b for b, m in zip(blocks, marks, strict=True)]


def whole_article(containers: list[Container], start: int, own: list[float], good: list[float], shown: list[float],
                  heading: list[float]) -> int:
    """The outermost container around ``start`` that adds running text to it, such as a lead or the main heading.

    Boxes directly in the page are no part of the article, and neither are links; where they are many, nothing is added.
    An article or main element is never left.
    """
    around = [start]
    while containers[around[-1]].parent >= 0:
        around.append(containers[around[-1]].parent)
    tags = [containers[i].tag for i in around]
    end = next((tags.index(tag) for tag in ("main", "article") if tag in tags), len(tags))
    # Containers with one path are extracted together.
    same = [i for i, c in enumerate(containers) if c.path == containers[start].path and (c.parent < 0 or containers[c.parent].path != c.path)]
    text, all_text, title = (sum(sums[i] for i in same) for sums in (good, shown, heading))
    best, direct = start, 0.0
    for i in around[1:end + 1]:
        direct += own[i]
        added = good[i] - text
        if containers[i].tag in PAGE_TAGS:
            added = direct + (0 if title else heading[i])
        if added > 0 and shown[i] - all_text - added <= MOST_BESIDE * text:
            best, direct, text, all_text, title = i, 0.0, good[i], shown[i], heading[i]
    return best


def best_path(containers: list[Container], blocks: list[Block]) -> str | None:
    """The path with the highest score on the page, or None for a page without text.

    A container's score is the running text inside it, less the more of its
    text lies in links and noise.  Deeper containers, those with the main
    heading, and article elements count for more; then the best one gives way to one around it that has more of the article.
    """
    good, whole, shown, heading, own = ([0.0] * len(containers) for _ in range(5))
    for b in blocks:
        whole[b.container] += len(b.text)
        if not b.noise:
            running = max(0, len(b.text) - 2 * b.link_chars)
            good[b.container] += running
            shown[b.container] += len(b.text)
            (heading if b.heading else own)[b.container] += running
    scores: dict[str, float] = defaultdict(float)
    for i in range(len(containers) - 1, -1, -1):
        c = containers[i]
        if i:
            for sums in (good, whole, shown, heading):
                sums[c.parent] += sums[i]
        if good[i]:
            scores[c.path] += (good[i] ** 2 / whole[i] * 1.1 ** min(c.depth, PATH_LEVELS) * (1.3 if heading[i] else 1)
                               * (1.5 if c.tag in ("article", "main") else 1))
    if not scores:
        return None
    path = max(scores, key=lambda path: (scores[path], path))
    start = next(i for i, c in enumerate(containers) if c.path == path)
    return containers[whole_article(containers, start, own, good, shown, heading)].path


def main_text(page: str | None, host_path: str | None) -> str:
    """The text blocks in the containers at ``host_path``, or else in the page's own best ones, two line breaks apart."""
    containers, blocks = parse(page or "")
    if all(c.path != host_path for c in containers):
        host_path = best_path(containers, blocks)
    inside = []
    for c in containers:
        inside.append(c.path == host_path or c.parent >= 0 and inside[c.parent])
    return "\n\n".join(b.text for b in blocks if inside[b.container] and not b.noise)


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text) of each page: its article, without menus, notices, adverts, forms and reader comments.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line.  A null or empty page, and
    one without text, gives an empty text.  Pages whose URL is null or has no
    host vote together.  Repeated rows are extracted each, other columns are
    ignored, and an empty table gives an empty result.
    """
    source = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[page].alias("html"),
                          F.coalesce(F.lower(F.try_parse_url(pages[url], F.lit("HOST"))), F.lit("")).alias("host"))

    def votes(batch: pa.RecordBatch) -> Iterator[dict]:
        best = (best_path(*parse(text.as_py() or "")) for text in batch["html"])
        total = Counter((host, path) for host, path in zip(batch["host"].to_pylist(), best, strict=True) if path is not None)
        yield {"host": [h for h, _ in total], "path": [p for _, p in total], "votes": list(total.values())}

    winners = (map_batches(source.select("host", "html"), votes, "host string, path string, votes bigint")
               .groupBy("host", "path").agg(F.sum("votes").alias("votes"))
               .groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path")))

    def extract(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {"key": batch["key"], "url": batch["url"],
               "text": [main_text(t.as_py(), p.as_py()) for t, p in zip(batch["html"], batch["path"], strict=True)]}

    # The winners are written first: when they are few, the pages need no shuffle to meet them.
    agreed = source.join(staged(winners, "host-paths"), "host", "left")
    return (map_batches(agreed, extract, f"key {dict(source.dtypes)['key']}, url string, text string")
            .withColumnsRenamed({"key": key, "url": url}))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))
