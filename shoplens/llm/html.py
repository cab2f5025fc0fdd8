"""Main text of web pages: flat text blocks, judged by a decision tree on their shape and that of their neighbours.

A page is cut into blocks of text at block-level tags.  Each block has its
number of words, its link density, and what surrounds it (an article, or a
part such as a menu or an advert, told by tag, class, id or role).  A form or
named part that encloses the main text is no such part.  The tree is
trained on the small labelled table below, of pages made up for it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import prepare_workers

MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<comment>\Z))"
    r"""|<(?:svg|math)(?=[\s/])(?:[^<>"']|"[^"]*"|'[^']*')*/>"""
    r"|<(?P<raw>script|style|title|noscript|template|textarea|select|iframe|object|svg|math)(?![\w:-])[^>]*>.*?(?:</(?P=raw)\s*>|(?P<unclosed>\Z))"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>"']|"[^"]*"|'[^']*')*|[^>]*)>"""
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?<![\w:.-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Tags that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that go on until they are closed; others end with the next block.
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
ARTICLE_TAGS, ASIDE_TAGS = frozenset(["article", "main"]), frozenset("aside button dialog footer form menu nav search".split())
#: Parts of class, id and role names that mark what does not belong to the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget".split()
)
#: What follows these in a name is only something that the part has or lacks, as in ``has-sidebar``.
HAVING = frozenset("has have with no without".split())
#: Page builders wrap every element in a "something-widget"; only as a name's first word does this mean an addition to the page.
WRAPPING = "widget"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: With so many words of running text before it, a longer part is no wrapper of the main text but something added to it, such as comments.
TEXT_BEFORE = 20

#: Pages made up for training: fragments in page order, with 1 for main text.
LABELLED = (
    (("<nav><ul><li><a>Home</a></li><li><a>World news</a></li></ul></nav>", 0), ("<article><h1>Rain at last</h1>", 1), ("<p>After a dry month rain fell over the whole valley, and farmers took to the fields.</p>", 1), ("<p>Good.</p>", 1), ("</article><footer>All rights reserved by the paper and its owners.</footer>", 0)),
    (("<div class='ad'>Buy now and save a lot of money on every pair of shoes in our shop.</div>", 0), ("<article><h2>Bridge opens</h2>", 1), ("<p><a>The mayor</a> cut the ribbon.</p>", 1), ("<div class='comments'><p>I was there and it was a lovely day for all of us, thank you.</p></div>", 0), ("</article><aside>More from this writer and from others that you may like to read today</aside>", 0)),
    (("<div><a>Home</a> <a>About</a> <a>Contact</a></div>", 0), ("<h1>A short history of the old mill by the river</h1>", 1), ("<p>The mill was built of stone by two brothers who had come from the coast with their families.</p>", 1), ("<p>It ground corn for the town for nearly a hundred years until the great flood carried off its wheel.</p>", 1), ("<div><a>Next page</a></div>", 0), ("<div>Imprint</div>", 0)),
    (("<ul><li><a>Sport</a></li><li><a>Weather</a></li></ul>", 0), ("<p>The team trained on the small pitch behind the school because the large one was still under water.</p>", 1), ("<p>Nobody minded much, and in the evening they all had soup together in the hall next to the church.</p>", 1), ("<form>Your name and your address please, so that we can write to you every week</form>", 0)),
    (("<div class='cookie-notice'>We use cookies to make this site work well for every reader who comes here.</div>", 0), ("<main><h1>Soup</h1>", 1), ("<ul><li>Two onions</li>", 1), ("<li><a>Stock</a></li></ul>", 1), ("<p>Cook it slowly.</p></main>", 1), ("<div id='sidebar'><p>Ten more soups that keep you warm in winter, chosen by our readers last year.</p></div>", 0)),
    (("<nav><a>Home</a> <a>Gardens</a></nav>", 0), ("<article><h1>Beans in spring</h1>", 1), ("<p>Plant the beans in rows once the last frost has gone, and water them each evening.</p>", 1), ("<p>Then wait.</p></article>", 1)),
    (("<article><p>The library stays shut on Monday while the new shelves are put up.</p></article>", 1),),
    (("<div><a>Home</a> <a>Town</a></div>", 0), ("<article><p>Closed.</p></article>", 1)),
    (("<div><a>Home</a> <a>Town</a></div>", 0), ("<p>Closed today.</p>", 1)),
    (("<h1>Snow</h1>", 1), ("<p>Drivers must take the long way round by the lake for at least another week.</p>", 1), ("<article><p>The road over the pass is closed until the ploughs have come through.</p></article>", 1), ("<div>Copyright by the owners of this paper</div>", 0)),
    (("<h1>Snow on the pass</h1>", 1), ("<article><p>Closed.</p></article>", 1), ("<div>Imprint</div>", 0)),
    (("<div><a>Boats</a> <a>Trains</a></div>", 0), ("<h1>Ferries</h1>", 1), ("<h2>Today</h2>", 1), ("<p>The ferry crosses the bay twice a day and carries the post, the milk and a few passengers.</p>", 1), ("<p>In winter it stays in port.</p>", 1)),
    (("<p>The lamp in the tower was lit again last night after eleven years of darkness.</p>", 1),),
)


def names_in(attributes: str, by_id: bool = True) -> set[str]:
    """The words in a tag's class, role and (``by_id``) id that say what it is."""
    names = set()
    for attribute, *found in NAMES.findall(attributes):
        if attribute.lower() == "id" and not by_id:
            continue
        for name in "".join(found).split():
            for place, part in enumerate(NAME_PART.findall(name)):
                if part.lower() in HAVING:
                    break
                if not place or part.lower() != WRAPPING:
                    names.add(part.lower())
    return names


def wrappers(parts: list[tuple[int, bool, int]], blocks: list[tuple[str, int, int, int, int]], headings: set[int]) -> set[int]:
    """The page (0) and the parts around its main text, from the outside in.

    A part has the one around it, whether it may be a wrapper, and the number
    of blocks before it.  It is one if it holds most of the unlinked words of
    the page or wrapper around it, which has no running text of its own in an
    article or before the part.
    """
    total, running = [0] * len(parts), defaultdict(list)
    for i, (_, words, linked, article, part) in enumerate(blocks):
        total[part] += words - linked
        if i not in headings and words > linked:
            running[part].append((i, words - linked, article))
    largest: dict[int, int] = {}
    for part in range(len(parts) - 1, 0, -1):
        around, may_wrap, _ = parts[part]
        if may_wrap:
            total[around] += total[part]
            if total[part] >= total[largest.get(around, part)]:
                largest[around] = part
    found, part = {0}, 0
    while (inner := largest.get(part)) and 2 * total[inner] > total[part]:
        if any(article for _, _, article in running[part]) or sum(n for i, n, _ in running[part] if i < parts[inner][2]) >= TEXT_BEFORE:
            break
        found.add(inner)
        part = inner
    return found


def blocks_of(html: str) -> list[tuple[str, int, int, int, int]]:
    """Text, words, words in links, whether in an article and whether in another part, of each block in page order."""
    out: list[tuple[str, int, int, int, int]] = []
    open_: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, in an article, number of the innermost other part
    others: list[tuple[int, bool, int]] = [(0, True, 0)]
    headings: set[int] = set()
    parts: list[str] = []
    linked: list[str] = []
    in_link, brief, heading = False, 0, False

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            if heading:
                headings.add(len(out))
            out.append((text, text.count(" ") + 1, min(len(unescape("".join(linked)).split()), text.count(" ") + 1), open_[-1][1], brief or open_[-1][2]))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    at, last, hidden, opened = 0, html.rfind(">") + 1, False, Counter()
    # After the last '>' no tag can end; looking for one from each '<' there would take quadratic time.
    for mark in MARKUP.finditer(html, 0, last):
        if mark.start() > at:
            add(html[at : mark.start()])
        at = mark.end()
        tag = mark["tag"]
        if tag is None:
            hidden = mark["comment"] is not None or mark["unclosed"] is not None
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not mark["close"]
            linked.append(" ")
        elif tag == "br":
            add(" ")
        elif tag in BLOCK_TAGS:
            end_block()
            brief, heading = 0, tag in HEADINGS and not mark["close"]
            if mark["close"]:
                if opened[tag]:
                    depth = next(i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag)
                    opened.subtract(name for name, *_ in open_[depth:])
                    del open_[depth:]
                continue
            _, article, part = open_[-1]
            other = tag in ASIDE_TAGS or tag == "header" and not article
            may_wrap = tag == "form" or not other
            if tag in ARTICLE_TAGS:
                article = 1
            elif tag not in ("html", "body") and mark["rest"] and may_wrap:
                # An id on a heading or paragraph is a target for links and names its topic.
                names = names_in(mark["rest"], tag in CONTAINERS)
                other = other or not names.isdisjoint(ASIDE_NAMES) or "header" in names and not article
                may_wrap = not names - {"form"} or not names <= ASIDE_NAMES
            if other:
                others.append((part, may_wrap and tag in CONTAINERS, len(out)))
                part = len(others) - 1
            if tag in CONTAINERS:
                opened[tag] += 1
                open_.append((tag, article, part))
            else:
                brief = part
    if not hidden:
        add(html[at:].partition("<!--")[0])
    end_block()
    around = wrappers(others, out, headings)
    return [(*block[:4], int(block[4] not in around)) for block in out]


def features(blocks: list[tuple[str, int, int, int, int]]) -> np.ndarray:
    """In an article, in another part, beside the page's article, then words and link density of each block and of the ones before and after."""
    own = np.array([b[1:] for b in blocks], float).reshape(-1, 4)
    shape = np.stack([own[:, 0], own[:, 1] / np.maximum(own[:, 0], 1)], axis=1)
    around = np.pad(shape, ((1, 1), (0, 0)))
    beside = (own[:, 2:3] == 0) & own[:, 2].any()
    return np.concatenate([own[:, 2:], beside, shape, around[:-2], around[2:]], axis=1)


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above) or the share of ones."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= threshold
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, threshold, low)
    if best is None:
        return float(y.mean())
    _, feature, threshold, low = best
    return feature, float(threshold), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def is_main(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree >= 0.5)
    feature, threshold, below, above = tree
    return np.where(x[:, feature] <= threshold, is_main(below, x), is_main(above, x))


def train(pages: tuple = LABELLED) -> tuple | float:
    """The tree for pages given as labelled fragments; the table is small and stays on the driver."""
    x, y = [], []
    for page in pages:
        counts = np.diff([0, *(len(blocks_of("".join(f for f, _ in page[: i + 1]))) for i in range(len(page)))])
        x.append(features(blocks_of("".join(f for f, _ in page))))
        y.append(np.repeat([label for _, label in page], counts))
    return grow_tree(np.concatenate(x), np.concatenate(y))


def main_text(html: str | None, tree: tuple | float) -> str:
    blocks = blocks_of(html or "")
    return "\n".join(b[0] for b, main in zip(blocks, is_main(tree, features(blocks)), strict=True) if main) if blocks else ""


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``: the blocks of main text, one a line; empty for null, empty or textless pages.

    A column that is already called ``text`` is replaced.
    """
    prepare_workers(pages.sparkSession)
    tree = train()

    @F.arrow_udf("string")
    def extracted(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py(), tree) for s in sources], pa.string())

    return pages.withColumn("text", extracted(F.col(html)))
