"""The main text of web pages, found by composite text density.

A page becomes a tree of elements.  What is never part of an article is taken out
first: scripts, styles, forms, menus, footers, sidebars, and elements whose class,
id or role names them as adverts, notices, comments and the like.  Every element
then gets a density: its characters per tag, raised for plain text and lowered for
links.  The element whose children have the greatest sum of densities holds the
main text.  Text beside it joins in where it belongs to the article as well: the
headings above it, elements of the same tag and class, and paragraphs, lists and
tables that are at least as dense as the sparsest element on the way from the body
down to it.

When a page marks exactly one ``<article>``, that element is the place to look, and
all of it counts.

Character references are decoded, white space (any that Unicode knows, no-break
spaces too) becomes one space, and blocks are joined by one space.  A null or empty
page, or one without text, gives an empty text.  Broken markup is read as browsers
do: unclosed elements end with their parent, stray end tags are ignored.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import read_table

MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"  # a comment
    r"|<[!?][^>]*(?:>|\Z)"  # a declaration
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is text up to their own end tag, never markup.
RAW_TEXT = frozenset("script style title textarea iframe noembed noframes xmp".split())
# Elements that stand apart from the text around them and end an open paragraph.
BLOCKS = frozenset(
    "html head title body main article section div header footer nav aside address hgroup h1 h2 h3 h4 h5 h6 p hr pre "
    "blockquote figure figcaption ul ol li dl dt dd menu table caption thead tbody tfoot tr td th form fieldset legend "
    "details summary dialog select option".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
FLOW = HEADINGS | frozenset("p blockquote pre ul ol dl table figure".split())

# Elements that are no part of an article's text.
OTHER_CONTENT = RAW_TEXT | frozenset(
    "head nav footer aside form button select option noscript template svg math canvas object audio video dialog menu".split()
)
# A class, id or role that names a page header or a small extra.
OTHER_WHOLE_NAMES = frozenset("header site-header page-header masthead banner widget".split())
# Words that name such content within a class, id or role, and words that turn their sense.
OTHER_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion "
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar footer "
    "sidebar aside complementary contentinfo related recommended recommendations "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup "
    "comment comments disqus discussion respond replies reply share sharing social login search searchbox".split()
)
TURNING_NAMES = frozenset("has with without no free".split())


def names_other_content(name: str) -> bool:
    """Whether one class, id or role says that its element is not part of an article."""
    words = re.findall("[a-z]+", name)
    return name in OTHER_WHOLE_NAMES or (not OTHER_NAMES.isdisjoint(words) and TURNING_NAMES.isdisjoint(words))


# What a start tag ends when it is still open, and the elements that shield it.
GROUPS = {
    "p": 0, "li": 1, "dt": 2, "dd": 2, "td": 3, "th": 3, "tr": 4, "option": 5, "a": 6,
}
SHIELDS = {
    "ul": (1,), "ol": (1,), "menu": (1,), "dl": (2,), "table": (0, 3, 4), "tr": (3,),
    "td": (0, 6), "th": (0, 6), "caption": (0, 6), "button": (0,), "object": (0, 6), "select": (5,),
}
NONE_OPEN = (-1,) * 7


class Page:
    """The elements of a page in document order, as lists with one entry per element.

    ``pieces`` holds the text between tags and the element it belongs to; a piece
    of None is a border between blocks.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.names = ["#root"], [-1], [()]
        self.pieces: list[tuple[int, str | None]] = []
        self.read(html)

    def read(self, html: str) -> None:
        tags, parents, names, pieces = self.tags, self.parents, self.names, self.pieces
        # The open elements, how many are open by tag, and which ones a start tag could end.
        stack, n_open, near = [0], {}, [NONE_OPEN]

        def close(depth: int) -> None:
            while len(stack) > depth:
                tag = tags[stack.pop()]
                near.pop()
                n_open[tag] -= 1
                if tag in BLOCKS:
                    pieces.append((stack[-1], None))

        at = 0
        while at < len(html):
            markup = MARKUP.search(html, at)
            if markup is None:
                pieces.append((stack[-1], html[at:]))
                break
            if markup.start() > at:
                pieces.append((stack[-1], html[at : markup.start()]))
            at = markup.end()
            closing, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                if n_open.get(tag):
                    depth = len(stack) - 1
                    while tags[stack[depth]] != tag:
                        depth -= 1
                    close(depth)
                continue
            if tag in BLOCKS and near[-1][0] > 0:
                close(near[-1][0])
            if tag in BLOCKS or tag == "br":
                pieces.append((stack[-1], None))
            group = GROUPS.get(tag)
            if group is not None and near[-1][group] > 0:
                close(near[-1][group])
            if tag in VOID:
                continue
            tags.append(tag)
            parents.append(stack[-1])
            names.append(tuple(" ".join(NAMES.findall(attributes)).lower().replace('"', " ").replace("'", " ").split()))
            stack.append(len(tags) - 1)
            n_open[tag] = n_open.get(tag, 0) + 1
            open_now = near[-1]
            if tag in SHIELDS or group is not None:
                changed = list(open_now)
                for shielded in SHIELDS.get(tag, ()):
                    changed[shielded] = -1
                if group is not None:
                    changed[group] = len(stack) - 1
                open_now = tuple(changed)
            near.append(open_now)
            if tag in RAW_TEXT:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, at)
                pieces.append((stack[-1], html[at : end.start() if end else len(html)]))
                at = end.end() if end else len(html)
                close(len(stack) - 1)

    def other_content(self) -> list[bool]:
        """Per element, whether it lies in content that is not part of an article."""
        tags, parents = self.tags, self.parents
        # Elements around an article are page frames, whatever their class says; so are those
        # around a top heading, unless they are a page header.
        frame = [tag in ("html", "body", "main", "article") for tag in tags]
        titled = [tag == "h1" for tag in tags]
        for node in range(len(tags) - 1, 0, -1):
            frame[parents[node]] |= frame[node]
            titled[parents[node]] |= titled[node]
        in_article, out = [False] * len(tags), [False] * len(tags)
        for node in range(1, len(tags)):
            parent, tag, names = parents[node], tags[node], self.names[node]
            in_article[node] = in_article[parent] or tag in ("article", "main")
            if out[parent] or tag in OTHER_CONTENT or (tag == "header" and not in_article[node]):
                out[node] = True
            elif tag == "article":
                out[node] = not OTHER_NAMES.isdisjoint(names)
            elif names and not frame[node] and any(map(names_other_content, names)):
                out[node] = not titled[node] or not OTHER_WHOLE_NAMES.isdisjoint(names)
        return out

    def main_text(self) -> str:
        tags, parents = self.tags, self.parents
        out = self.other_content()
        size = len(tags)
        chars, linked, n_tags, n_links = [0] * size, [0] * size, [1] * size, [0] * size
        in_link = [False] * size
        for node in range(1, size):
            in_link[node] = in_link[parents[node]] or tags[node] == "a"
        for node, text in self.pieces:
            if text and not out[node]:
                n = len(text.strip())
                chars[node] += n
                linked[node] += n if in_link[node] else 0
        for node in range(size - 1, 0, -1):
            if not out[node]:
                up = parents[node]
                chars[up] += chars[node]
                linked[up] += linked[node]
                n_tags[up] += n_tags[node]
                n_links[up] += n_links[node] + (tags[node] == "a")
        if not chars[0]:
            return ""

        page_links = linked[0] / chars[0]
        density = [0.0] * size
        sums = [0.0] * size
        for node in range(size - 1, 0, -1):
            c, l = chars[node], linked[node]
            if c and not out[node]:
                base = log(c / max(c - l, 1) * l + page_links * c + e)
                weight = log(max(c / max(l, 1) * n_tags[node] / max(n_links[node], 1), 1)) / log(base + 1)
                density[node] = c / n_tags[node] * weight
                sums[parents[node]] += density[node]

        articles = [i for i in range(size) if tags[i] == "article" and not out[i] and chars[i] > linked[i]]
        if len(articles) == 1:
            chosen = set(articles)
        else:
            chosen = self.around_densest(density, sums, chars, linked)
        inside = [False] * size
        for node in range(size):
            inside[node] = node in chosen or (node > 0 and inside[parents[node]])
        kept = [" " if text is None else unescape(text) for node, text in self.pieces if inside[node] and not out[node]]
        return " ".join("".join(kept).split())

    def around_densest(self, density: list[float], sums: list[float], chars: list[int], linked: list[int]) -> set[int]:
        """The element with the greatest sum of densities and what belongs to it beside its path to the body."""
        tags, parents = self.tags, self.parents
        best = max(range(len(tags)), key=sums.__getitem__)
        if not sums[best]:
            return {0}
        path = [best]
        while parents[path[-1]] >= 0 and tags[path[-1]] not in ("body", "main"):
            path.append(parents[path[-1]])
        threshold = min(density[node] for node in path if node > 0) if best else 0.0
        step = {parents[node]: node for node in path[:-1]}
        chosen = {best}
        for node in range(1, len(tags)):
            on_path = step.get(parents[node])
            if on_path is None or node == on_path or not chars[node] or 2 * linked[node] > chars[node]:
                continue
            tag, names = tags[node], self.names[node]
            above = tag in HEADINGS and node < best
            alike = tag == tags[on_path] and names == self.names[on_path] and (names or tag == "section")
            paragraph = tag in FLOW and tags[parents[node]] != "body"
            if above or alike or (paragraph and density[node] >= threshold):
                chosen.add(node)
        return chosen


def main_text(html: Column) -> Column:
    """The main text of the web page ``html``."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([Page(page).main_text() if page else "" for page in pages], dtype=object)

    return extract(html)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``, and ``n_chars``, its code points.

    Existing columns of these names are replaced.  Every row comes back, in any number of copies.
    """
    return pages.withColumn("text", main_text(F.col("html"))).withColumn("n_chars", F.char_length("text").cast("long"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
