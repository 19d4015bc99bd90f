"""Main text of web pages, by a graphical model on the tree of their elements.

Every block element and every run of text is a node that is content or not. How likely each is depends on what the node
looks like and on its parent. Messages pass up the tree and down again (sum-product), which on a tree gives each node's
exact chance of being content given the whole page. The probabilities are counted on a few labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read_corpus, ship_package

#: Elements whose content is never text of the page. In the first, tags don't count until their own end tag, or the page's end.
_RAW = "script|style|title|noframes|textarea|iframe"
_SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "noscript template object svg math".split()}
#: A select also ends where a block begins.
_SKIPPED["select"] = re.compile(r"</select\s*>|(?=</?(?:address|article|aside|body|div|footer|form|h[1-6]|header|main|nav|ol|p|section|table|ul)(?![\w-]))", re.I)
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})(?![\w-])(?:.*?</(?P=raw)\s*>|.*\Z)|<[!?][^>]*+>?|<(?P<end>/)?(?P<tag>[a-z][^\s/><]*+)(?P<rest>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+[^<>]*+)>?""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.I)
#: Elements that don't end a run of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content. A head counts as one: its end tag may be missing, and all it can hold is void or skipped.
_VOID = frozenset("area base br col embed head hr input link meta param source track".split())
#: Elements that end when another of their group begins.
_SIBLINGS = {**dict.fromkeys(("li",), "li"), **dict.fromkeys(("dt", "dd"), "dd"), **dict.fromkeys(("td", "th"), "td"), "tr": "tr", "option": "option"}
_SCOPES = frozenset("ul ol dl table".split())
_DEEPEST = 500  # as in browsers, deeper elements are siblings

#: Labelled pages, made up: elements marked ``main`` are content with all inside them, up to elements marked ``other``.
LABELLED = (
    '<body><nav><ul><li><a href=1>Home</a><li><a href=2>News</a><li><a href=3>About us</a></ul></nav><div class=ad>Buy the new phone today, cheaper than ever.</div><article main><h1>A long day at sea</h1><p>The boat left early, and the wind was kind to us all morning.<p>By noon we had seen two whales.<p>Yes.</article><footer>(c) Harbour Times. All rights reserved.</footer></body>',
    '<body><header><a href=1>Site name</a><p>The best stories</p></header><div id=content main><h1>How to bake</h1><p>Mix flour with water, salt and yeast, then wait for an hour.</p><ul><li>Flour</li><li>Water</li></ul><p>Bake it.</p><div class="share social" other><a href=1>Share</a><a href=2>Post</a></div></div><aside class=sidebar><h3>Popular</h3><ul><li><a href=1>Ten soups for winter</a><li><a href=2>Bread</a></ul></aside><footer><p>Contact us, imprint</p></footer></body>',
    '<body><div class=menu><a href=1>Start</a> <a href=2>Shop</a></div><div class="cookie notice">We use cookies to make this site better. Accept?</div><main main><h1>Results of the vote</h1><p>The council voted on the new bridge last night, after a debate of four hours.</p><blockquote>It was time.</blockquote><table><tr><td>Yes</td><td>31</td></tr></table></main><section class=comments><h2>Comments</h2><div class=comment><p>I do not agree with the council at all, the old bridge was fine.</p></div><form>Write a comment</form></section></body>',
    '<body><div class=wrapper><div class=top-nav><ul><li><a href=1>A</a><li><a href=2>B</a></ul></div><div class=post main><h2>Notes on gardens</h2><p>Roses need sun. They need water as well, but less than most people think.</p><pre>plant, wait</pre><div class=advert other>Garden tools, now half the price for our readers.</div><p>More next week.</p></div><div class=related><p><a href=1>Notes on trees</a></p><p><a href=2>Notes on ponds</a></p></div><div class=footer>Written with care since 1999.</div></div></body>',
    '<body><p main>A page with nothing but a paragraph of text, which is all there is to read here.</p><p main>And a second one.</p></body>',
    '<p main>Part of a page, saved without the rest of it, as one paragraph of text.',
    '<h1 main>A title</h1><p main>And the text that goes with it, saved without the rest of the page.<p main>It ends here.',
    '<body><article main><h1>Short news</h1><p>Rain.</p></article><div class=promo>Subscribe to our newsletter and get a free book.</div><div class=popup>Sign up now for free.</div></body>',
    '<body><div id=main main><h1>A new road</h1><p>It was opened this morning by the mayor, who came by bicycle.</p><div class=ads other><p>Cars for sale, with a guarantee of three years.</p></div><p>It is four miles long.</p><div class=ad-banner other>Cheap tyres.</div><p>Maps are being printed again.</p><div class=newsletter other><p>Get the news by letter every morning.</p></div></div><div id=comments><h3>What readers say</h3><div class=comment><p>At last, I have waited for this road for most of my life.</p></div><div class="comment reply"><p>So have I.</p></div></div></body>',
    '<body><nav><ul><li><a href=1>Home</a><li><a href=2>Sport</a></ul></nav><article main><h1>Where to read on</h1><p>Three papers were written about the flood.</p><p><a href=1>The first one, with all the maps</a></p><ul><li><a href=1>Maps</a></li><li><a href=2>Tables</a></li><li><a href=3>Letters</a></li></ul><p><a href=4>Errata</a></p></article><footer><a href=1>Imprint</a></footer></body>',
    '<body><div class=menu><a href=1>Start</a></div><div class=article main><h2>Sources</h2><ol><li><a href=1>Report of the harbour office</a></li><li><a href=2>Minutes</a></li></ol><p><a href=3>Download</a></p><p>All of them are in the town library.</p></div><div class=related><ul><li><a href=1>More reports</a></li></ul></div></body>',
    '<body><header><a href=1>Town</a></header><main main><div><h1>Forms and fees</h1><p>The office is open on weekdays, and these papers can be had there.</p><ul><li><a href=1>Permits</a></li><li><a href=2>Dogs</a></li></ul><p>Fees are paid in cash.</p></div></main><footer><a href=1>Contact</a></footer></body>',
    '<body main><nav other><a href=1>Front page</a> <a href=2>Weather</a></nav><h1>Snow in May</h1><p>It fell on the hills before dawn, and was gone by breakfast.</p><p>Nobody had seen it coming, and few had seen it at all.</p><footer other>All rights reserved</footer></body>',
    '<body main><ul other><li><a href=1>Home</a></li><li><a href=2>Shop</a></li></ul><h2>Our mill</h2><p>It was built by the river two hundred years ago, and it still runs.</p><p>Flour is sold on Fridays.</p></body>',
    '<body><div id=top><a href=1>The Mill</a></div><div class=story-text main><h1>Bread prices</h1><p>A loaf costs more than it did last year.</p></div><div class=comments><p>My baker has not changed his prices at all, and his bread is better too.</p><p>Mine has.</p></div><div class=replies><p>I bake my own, which takes a day but costs next to nothing.</p></div><div class=footer>Imprint and contact</div></body>',
    '<body><div class=story main><h1>Cold soup</h1><p>Cucumbers, yoghurt and dill, and an hour in the cold.</p><aside other><p>Our book of soups is out, with more than a hundred recipes.</p></aside><p>Serve it in glasses.</p><div class=comments other><p>I made it twice this week and we all liked it very much.</p><p>Too much dill.</p></div></div><div class="cookie-notice"><p>This site keeps cookies, as all sites do. Read more about it.</p></div></body>',
)
_WORDS = re.compile(r"[a-z]+")
#: What words in class, id and role names say about an element.
_HINTS = {
    **dict.fromkeys("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal newsletter subscribe".split(), "advert"),
    **dict.fromkeys("nav navbar navigation menu breadcrumb breadcrumbs header masthead top toolbar tabs pagination pager".split(), "menu"),
    **dict.fromkeys("footer copyright legal imprint".split(), "footer"),
    **dict.fromkeys("sidebar aside widget related recommended popular share social tags".split(), "side"),
    **dict.fromkeys("comment comments reply replies disqus respond".split(), "comments"),
    **dict.fromkeys("cookie cookies consent notice alert gdpr complementary contentinfo search".split(), "notice"),
    **dict.fromkeys("content article post entry main story body text".split(), "content"),
}
_TAGS = frozenset("article main section div p h1 h2 h3 h4 h5 h6 ul ol li table tr td th blockquote pre nav header footer aside form button figure figcaption dl dd dt body address".split())


class Node(NamedTuple):
    parent: int
    looks: tuple[str, ...]
    text: str | None  #: None for elements
    label: bool | None
    kind: str  #: how closely it follows its parent: text, plain or named elements, or anything at the top of the page


def parse(page: str) -> list[Node]:
    """The page's blocks and runs of text, parents first; tolerant of missing and stray tags."""
    nodes: list[Node] = [Node(-1, ("root",), None, None, "top")]
    stack: list[tuple[str, int]] = [("", 0)]
    run: list[str] = []
    linked = links = 0

    def kind(otherwise: str) -> str:
        return "top" if stack[-1][0] in ("", "html", "body") else otherwise

    def close_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split()) if run else ""
        if text:
            share = linked / len(text)
            size = "short" if len(text) < 25 else "middle" if len(text) < 100 else "long"
            nodes.append(Node(stack[-1][1], (f"text {size}", f"links {0 if share < 0.3 else 1 if share < 0.7 else 2}"), text, nodes[stack[-1][1]].label, kind("text")))
        run.clear()
        linked = 0

    def close(names: frozenset[str] | set[str], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    at = 0
    endless: set[str] = set()  # elements without an end tag from here on
    for match in _TOKEN.finditer(page):
        if match.start() < at:  # in a skipped element
            continue
        if match.start() > at:
            run.append(page[at : match.start()])
            linked += (match.start() - at) * (links > 0)
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag in _INLINE:
            if tag == "a":
                links = 0 if match["end"] else 1
            continue
        close_run()
        links = 0
        if tag in _SKIPPED:
            if not match["end"] and tag not in endless and not (tag in ("svg", "math") and match["rest"].endswith("/")):
                end = _SKIPPED[tag].search(page, at)
                at = end.end() if end else at
                endless |= set() if end else {tag}
            continue
        if match["end"]:
            close({tag})
        elif tag not in _VOID:
            close({"p"}, within=frozenset(("td", "th", "li", "table", "button")))
            if tag in _SIBLINGS:
                close({t for t, group in _SIBLINGS.items() if group == _SIBLINGS[tag]}, within=_SCOPES)
            rest = match["rest"]
            names = _WORDS.findall(" ".join("".join(x) for x in _NAMES.findall(rest)).lower()) if "=" in rest else ()
            hints = sorted({_HINTS[n] for n in names if n in _HINTS})
            inherited = nodes[stack[-1][1]].label
            label = True if re.search(r"\bmain\s*$", rest) else False if re.search(r"\bother\s*$", rest) else inherited
            nodes.append(Node(stack[-1][1], (tag if tag in _TAGS else "other tag", *hints), None, label, kind("named" if hints else "plain")))
            if len(stack) < _DEEPEST:
                stack.append((tag, len(nodes) - 1))
    if at < len(page):
        run.append(page[at:])
    close_run()
    return nodes


class Model(NamedTuple):
    """Log-odds of content that a look adds by itself, and for each kind of node the chances of content below the rest and below content."""

    looks: dict[str, float]
    below: dict[str, tuple[float, float]]


def train(pages: Iterable[str]) -> Model:
    """Count looks and parents' labels on labelled pages, with a tenth of a count more for everything."""
    looks: dict[bool, Counter[str]] = {False: Counter(), True: Counter()}
    nodes_with, pairs = Counter(), Counter()
    for page in pages:
        nodes = parse(page)
        for node in nodes[1:]:
            label = bool(node.label)
            nodes_with[label] += 1
            looks[label].update(node.looks)
            pairs[node.kind, bool(nodes[node.parent].label), label] += 1
    chance = lambda look, label: (looks[label][look] + 0.1) / (nodes_with[label] + 0.2)
    odds = {look: math.log(chance(look, True) / chance(look, False)) for look in looks[True] | looks[False]}
    share = lambda kind, parent: (pairs[kind, parent, True] + 0.5) / (pairs[kind, parent, False] + pairs[kind, parent, True] + 1)
    return Model(odds, {kind: (share(kind, False), share(kind, True)) for kind in ("top", "named", "plain", "text")})


def marginals(nodes: list[Node], model: Model) -> list[float]:
    """Each node's chance of being content, by one pass of messages up and one down."""
    own = [math.exp(max(-30.0, min(30.0, sum(model.looks.get(x, 0.0) for x in node.looks)))) for node in nodes]
    up, belief = [1.0] * len(nodes), own  # odds that children and looks give a node; the message to its parent
    for i in range(len(nodes) - 1, 0, -1):
        odds, (below_rest, below_content) = belief[i], model.below[nodes[i].kind]
        message = (below_content * odds + 1 - below_content) / (below_rest * odds + 1 - below_rest)
        up[i] = message
        belief[nodes[i].parent] = max(1e-100, min(1e100, belief[nodes[i].parent] * message))
    chance = [0.0] * len(nodes)
    at_top = model.below["top"][0]
    root = belief[0] * at_top / (1 - at_top)
    chance[0] = root / (1 + root)
    for i in range(1, len(nodes)):
        parent, odds = chance[nodes[i].parent], belief[i]
        given = [b * odds / (b * odds + 1 - b) for b in model.below[nodes[i].kind]]
        chance[i] = parent * given[1] + (1 - parent) * given[0]
    return chance


@cache
def trained() -> Model:
    return train(LABELLED)


def main_text(page: str | None) -> str:
    """The page's content, white space as single spaces; empty if there is none."""
    nodes = parse(page or "")
    return " ".join(node.text for node, chance in zip(nodes, marginals(nodes, trained())) if node.text and chance > 0.5)


def extract_text(pages: DataFrame) -> DataFrame:
    """Every page's main text: page_id, url, text and n_chars (code points).

    A null or empty page has an empty text. Repeated rows and null ids are pages like any other; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_corpus(spark, root, "pages"))
