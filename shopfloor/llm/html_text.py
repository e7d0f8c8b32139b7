"""Main text of web pages by tree scoring.

A page becomes a small tree of elements. Menus, headers, footers, sidebars,
notices, adverts, forms, scripts and comments are marked with all they hold.
Every other text block passes points for its length and commas to its
ancestors, half as many per level, and links in an element discount its points.
Neither a class nor a form marks what holds the page's own article: layouts name
their parts on the elements around it, too, and some put the whole page in a form.
The element with most points is the container of the article; it is kept with
those siblings that also look like article text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?][^>]*+>""", re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never part of an article.
_LEFT_OUT = frozenset("""head script style noscript template nav header footer aside button select textarea
    iframe object svg canvas dialog menu""".split())
#: What a page's head can hold; anything else ends it, as its end tag is optional.
_HEAD = frozenset("title meta link base script style noscript template".split())
#: Of those, the ones whose content is plain characters up to their end tag.
_RAW = frozenset("script style textarea template noscript iframe".split())
#: Names in a class, id or role that mark boilerplate.
_BOILERPLATE = frozenset("""ad ads advert adverts advertisement banner sponsored promo sidebar side comment comments
    respond disqus cookie cookies consent notice notices alert popup modal newsletter subscribe nav navbar navigation
    menu breadcrumb breadcrumbs header masthead footer share sharing social related recommended pagination
    complementary contentinfo search""".split())
#: Words that can stand beside them in a name: 'site-footer' is a footer, 'no-sidebar' and 'comments-open' mark none.
_BESIDE = frozenset("""site primary secondary top bottom area bar body box buttons links list posts slot
    widget""".split())
#: Readers can write more than the page has itself.
_READERS = frozenset("comment comments respond disqus".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Inline elements do not end a text block.
_INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr img""".split())
#: Start tags that end an open element of the second set.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("article main section div td th li blockquote body table ul ol".split())


def _marked(tag: str, attributes: str) -> str:
    """What marks an element: ``readers``, ``layout`` or nothing.

    An article only counts as a comment, a page or its main part never.
    """
    if not attributes or tag in ("html", "body", "main"):
        return "layout" if tag == "form" else ""
    marks = {"comment"} if tag == "article" else _BOILERPLATE
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words & marks and words <= marks | _BESIDE:
                return "readers" if words & _READERS else "layout"
    return "layout" if tag == "form" else ""


class _Tree:
    """Elements in page order: tag, parent, whether left out, and text pieces with their element."""

    def __init__(self, html: str) -> None:
        self.tag, self.parent, self.dropped = ["root"], [0], [False]
        self._mark = [""]
        self.pieces: list[tuple[int, str | None]] = []  # None: a block ends here
        self._open = [0]
        # Where the open elements of each tag, and those that contain, stand among the open ones.
        self._places: dict[str, list[int]] = {"root": [0]}
        self._scopes = [0]
        at = 0
        while found := _MARKUP.search(html, at):
            self._text(html[at:found.start()])
            at = found.end()
            if tag := found["tag"]:
                tag = tag.lower()
                if found["close"]:
                    self._end(tag)
                else:
                    self._start(tag, found["attributes"])
                    if tag in _RAW or tag == "title":
                        end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                        at = end.end() if end else len(html)
                        self._end(tag)
        self._text(html[at:])
        self._drop_named()

    def _text(self, text: str) -> None:
        if self.tag[self._open[-1]] == "head" and text.strip():
            self._end("head")
        if text and not self.dropped[self._open[-1]]:
            self.pieces.append((self._open[-1], unescape(text) if "&" in text else text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _HEAD and self._places.get("head"):
            self._end("head")
        if tag not in _INLINE:
            self.pieces.append((self._open[-1], None))
            self._close_open(_ENDS.get(tag, {"p"}))
        if tag not in _VOID:
            above = self._open[-1]
            self.tag.append(tag)
            self.parent.append(above)
            self.dropped.append(self.dropped[above] or tag in _LEFT_OUT)
            self._mark.append("" if self.dropped[-1] else _marked(tag, attributes))
            self._places.setdefault(tag, []).append(len(self._open))
            if tag in _SCOPES:
                self._scopes.append(len(self._open))
            self._open.append(len(self.tag) - 1)

    def _drop_named(self) -> None:
        """Leave out what is marked, unless it holds the main part or an article that is in no other.

        A page with neither keeps a marked element that holds nearly all of its text.
        """
        n = len(self.tag)
        in_article, holds, size = [False] * n, [False] * n, [0] * n
        for i in range(1, n):
            in_article[i] = in_article[self.parent[i]] or self.tag[self.parent[i]] == "article"
        for i, text in self.pieces:
            size[i] += len(text.strip()) if text else 0
        for i in range(n - 1, 0, -1):
            size[self.parent[i]] += size[i]
            if not self.dropped[i]:
                own = self.tag[i] == "main" or self.tag[i] == "article" and not (in_article[i] or self._mark[i])
                holds[i] = holds[i] or own
                holds[self.parent[i]] = holds[self.parent[i]] or holds[i]
        if not holds[0]:
            holds = [size[i] * 10 > size[0] * 9 and self._mark[i] != "readers" for i in range(n)]
        for i in range(1, n):
            self.dropped[i] = self.dropped[i] or self.dropped[self.parent[i]] or bool(self._mark[i]) and not holds[i]
        self.pieces = [(i, text) for i, text in self.pieces if text is None or not self.dropped[i]]

    def _nearest(self, tag: str) -> int:
        """Depth of the innermost open element of a tag, 0 if there is none."""
        places = self._places.get(tag)
        return places[-1] if places else 0

    def _cut(self, depth: int) -> None:
        for i in self._open[:depth - 1:-1]:
            self._places[self.tag[i]].pop()
            if self.tag[i] in _SCOPES:
                self._scopes.pop()
        del self._open[depth:]

    def _close_open(self, tags: set[str]) -> None:
        """End the nearest open element of ``tags`` unless a container stands between."""
        depth = max(map(self._nearest, tags))
        if depth and depth >= self._scopes[-1]:
            self._cut(depth)

    def _end(self, tag: str) -> None:
        if tag not in _INLINE:
            self.pieces.append((self._open[-1], None))
        depth = self._nearest(tag)
        if depth and (tag not in _INLINE or depth > self._scopes[-1]):
            self._cut(depth)


def _container(tree: _Tree) -> set[int]:
    """The best-scoring element and its siblings of article text."""
    n = len(tree.tag)
    length, linked, in_link, points = [0] * n, [0] * n, [False] * n, [0.0] * n
    own: dict[int, list[str]] = {}
    block = list(range(n))
    for i in range(1, n):
        in_link[i] = tree.tag[i] == "a" or in_link[tree.parent[i]]
        if tree.tag[i] in _INLINE:
            block[i] = block[tree.parent[i]]
    for i, text in tree.pieces:
        if text is not None and (size := len(text.strip())):
            length[i] += size
            linked[i] += size * in_link[i]
            own.setdefault(block[i], []).append(text)
    for i in range(n - 1, 0, -1):
        length[tree.parent[i]] += length[i]
        linked[tree.parent[i]] += linked[i]
    for i, texts in own.items():
        gain = 1 + sum(t.count(",") for t in texts) + min(sum(map(len, texts)) / 100, 3)
        if tree.tag[i] not in ("p", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "blockquote"):
            points[i] += gain
        while i and gain > 1e-9:
            i = tree.parent[i]
            points[i] += gain
            gain /= 2
    scores = [p * (1 - k / (m or 1)) for p, k, m in zip(points, linked, length)]
    best = max(range(n), key=lambda i: (scores[i], i))
    up = best
    while up and tree.tag[up] not in ("article", "main"):
        up = tree.parent[up]
    if up:  # the page itself says where the article is; one that tells several stories has them side by side
        return {up} | {i for i in range(1, n) if tree.tag[i] == tree.tag[up] == "article" and tree.parent[i] == tree.parent[up]
                       and length[i] * 5 >= length[up] and linked[i] * 2 < length[i]}
    return {best} | {i for i in range(1, n) if best and tree.parent[i] == tree.parent[best] and length[i]
                     and linked[i] * 2 < length[i]
                     and (scores[i] >= scores[best] / 5 or tree.tag[i] in ("p", "h1", "h2", "h3", "blockquote", "pre"))}


def main_text(html: str | None) -> str:
    """Text of the article in ``html``: blocks in page order, white space as single spaces."""
    if not html:
        return ""
    tree = _Tree(html)
    chosen = _container(tree)
    inside = [False] * len(tree.tag)
    for i in range(len(inside)):
        inside[i] = i in chosen or (i > 0 and inside[tree.parent[i]])
    return " ".join("".join(" " if text is None else text for i, text in tree.pieces if inside[i]).split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if none), n_chars.

    Every page is read whole. Null html gives an empty text; ids and urls pass
    as they are, null or repeated. Other columns are not read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return (rows.mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
