"""The main text of web pages, found by scoring the page's element tree.

Every block of text passes points for its length and commas to the elements
around it, fewer the more of it is links.  The element with the most points is
the article, or the one around it that also holds others with many points;
siblings that hold article text too are kept with it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.stages import map_batches
from gridlens.llm.words import text_blocks

#: Elements whose content is code or data, never text.
CODE = frozenset("script style noscript template svg annotation annotation-xml iframe object canvas audio video select textarea title".split())
#: Elements that hold something other than the article.
ASIDES = frozenset("nav aside footer dialog menu button".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a block of text of their own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Blocks of running text; they pass their points on instead of keeping them.
PARAGRAPHS = frozenset("p pre blockquote li dd dt td th figcaption".split()) | HEADINGS
#: A start tag on the left ends an open element on the right when it stands inside it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
#: Elements that such an implied end doesn't reach beyond.
SCOPES = frozenset("ul ol dl table article section div body main aside nav footer header form".split())
#: Words in a class, id or role that mark an element as something other than the article.
ASIDE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted recommended related
    replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
#: Those of them that mark what readers wrote, which may be longer than the article.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
#: An element with this share of the best one's score holds article text too.
HIGH_SHARE = 0.2
#: Points of a marked element's text, about two long paragraphs, from which it can be the article.
ARTICLE_POINTS = 8
#: Points from which a marked element inside the article is part of it: about one long paragraph.
PART_POINTS = 4
#: Elements whose pieces may be named for what the text is about.
VERBATIM = frozenset("pre code".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDES or tag == "header" and not in_article:
        return True
    return bool(attributes) and tag not in ("html", "body", "article", "main") and bool(_HIDDEN.search(attributes))


def _marks(attributes: str, titled: bool) -> set[str]:
    """The words in an element's names that say it is not the article.

    Where the element may be ``titled``, its id can come from a heading, such as
    "related-work"; then it counts only if it consists of such words.
    """
    found: set[str] = set()
    for kind, *names in _NAMES.findall(attributes):
        words = {word.lower() for word in _WORD.findall("".join(names))}
        if not titled or kind.lower() != "id" or words <= ASIDE_WORDS:
            found |= words & ASIDE_WORDS
    return found


class _Page:
    """The element tree as parallel lists, parents before children, and the text blocks in page order."""

    def __init__(self, source: str):
        self.parent, self.tag, self.dropped, self.in_article = [-1], ["html"], [False], [False]
        self.marks: list[set[str]] = [set()]
        self.blocks: list[tuple[int, list[str], list[int]]] = []  # element, pieces, characters in links
        self._open = [0]
        self._links = 0
        self._fresh = True
        self._read(source)

    def _read(self, source: str) -> None:
        at = 0
        while True:
            token = _TOKEN.search(source, at)
            self._text(source[at:token.start() if token else len(source)])
            if not token:
                return
            at = token.end()
            if not token[2]:
                continue
            tag = token[2].lower()
            if token[1]:
                self._end(tag)
            elif tag in CODE:
                if not token[3].endswith("/"):
                    close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                    at = close.end() if close else len(source)
            elif tag in VOID:
                if tag in BLOCKS:
                    self._fresh = True
                else:
                    self._text(" " if tag == "br" else "")
            else:
                self._start(tag, token[3])

    def _text(self, text: str) -> None:
        here = self._open[-1]
        if not text or self.dropped[here]:
            return
        if self._fresh:
            block = next((i for i in reversed(self._open) if self.tag[i] in BLOCKS or self.marks[i]), 0)
            self.blocks.append((block, [], [0]))
            self._fresh = False
        self.blocks[-1][1].append(text)
        if self._links:
            self.blocks[-1][2][0] += len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._fresh = True
            self._end_implied(("p",) if tag not in ENDS else (*ENDS[tag], "p"))
        above = self._open[-1]
        self.parent.append(above)
        self.tag.append(tag)
        inside = self.in_article[above] or any(self.tag[i] in VERBATIM for i in self._open[-3:])
        inline = tag not in BLOCKS and "-" not in tag
        # Names of headings, and of pieces of a line inside the article, say what the text is about.
        named = attributes and tag not in ("html", "body") and tag not in HEADINGS and not (inline and inside)
        marks = _marks(attributes, inside or tag == "section") if named else set()
        if tag == "form":  # some pages are a single form
            marks.add(tag)
        # A marked piece of a line can't be a wrapper; custom elements, with a hyphen in their name, can.
        inline &= bool(marks)
        self.dropped.append(self.dropped[above] or inline or _is_aside(tag, attributes, self.in_article[above]))
        self.marks.append(marks)
        self._fresh |= bool(marks) and not inline
        self.in_article.append(self.in_article[above] or tag in ("article", "main"))
        self._open.append(len(self.tag) - 1)
        self._links += tag == "a"

    def _end_implied(self, tags: tuple[str, ...]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[depth]]
            if tag in tags:
                self._close(depth)
            elif tag in SCOPES:
                return

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._fresh = True
        for depth in range(len(self._open) - 1, 0, -1):
            here = self.tag[self._open[depth]]
            if here == tag:
                self._close(depth)
                return
            if here in SCOPES and tag not in BLOCKS:
                return

    def _close(self, depth: int) -> None:
        self._fresh |= any(self.marks[i] and "-" in self.tag[i] for i in self._open[depth:])
        self._links -= sum(self.tag[i] == "a" for i in self._open[depth:])
        del self._open[depth:]


def _own_points(text: str, links: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, links / len(text)))


def _without_marked(page: _Page, blocks: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Leave out the blocks in marked elements, unless the element is a wrapper that holds the article.

    That is one with most of the text in the page's article and main elements, or
    most of all text.  Inside these elements a part with some running text of its own stays too.
    """
    n = len(page.tag)
    article = [False] * n  # inside an article or main element that isn't a comment
    comments = [False] * n
    for i in range(1, n):
        article[i] = article[page.parent[i]] or page.tag[i] in ("article", "main") and not page.marks[i] & COMMENT_WORDS
    holds, in_articles, genuine = [0.0] * n, [0.0] * n, [False] * n
    for i in range(n - 1, 0, -1):
        genuine[i] |= page.tag[i] in ("article", "main") and not page.marks[i] & COMMENT_WORDS
        genuine[page.parent[i]] |= genuine[i]
    for i in range(1, n):
        comments[i] = comments[page.parent[i]] or bool(page.marks[i] & COMMENT_WORDS) and not genuine[i]
    for node, text, links in blocks:
        if not comments[node]:
            holds[node] += _own_points(text, links)
            in_articles[node] += _own_points(text, links) * article[node]
    for i in range(n - 1, 0, -1):
        holds[page.parent[i]] += holds[i]
        in_articles[page.parent[i]] += in_articles[i]
    dropped = comments
    for i in range(1, n):
        wrapper = (genuine[i] and in_articles[i] > in_articles[0] / 2 or holds[i] > max(ARTICLE_POINTS, holds[0] / 2)
                   or article[page.parent[i]] and holds[i] >= PART_POINTS)
        dropped[i] |= dropped[page.parent[i]] or bool(page.marks[i]) and page.tag[i] not in ("article", "main") and not wrapper
    return [block for block in blocks if not dropped[block[0]]]


def _common_container(page: _Page, score: list[float]) -> tuple[int, list[float]]:
    """The element around the best one that also holds the other high-scoring ones, and the best score inside each element.

    The page's body is not taken: it holds everything else too.
    """
    best = max(range(len(score)), key=score.__getitem__)
    peak = score.copy()
    children: list[list[int]] = [[] for _ in score]
    for i in range(len(score) - 1, 0, -1):
        peak[page.parent[i]] = max(peak[page.parent[i]], peak[i])
        children[page.parent[i]].append(i)
    high, at = HIGH_SHARE * score[best], best
    while at > 0 and page.tag[at] not in ("html", "body"):
        above = page.parent[at]
        if high and any(i != at and peak[i] >= high for i in children[above]):
            # At the top the part of the body stands for what it holds, beside the other parts.
            best = at if page.tag[above] in ("html", "body") else above
        at = above
    return best, peak


def main_text(source: str | None) -> str:
    """The article of one page: its blocks in page order, joined by an empty line.

    White space inside a block becomes one space and character references are
    decoded.  Missing and empty pages, and pages with nothing but menus, forms
    and the like, give an empty text.  Broken markup is read as browsers do:
    open paragraphs end at the next block, unknown end tags are ignored.
    """
    if not source:
        return ""
    page = _Page(source)
    blocks = [(node, text, links[0]) for node, pieces, links in page.blocks
              if (text := " ".join(html.unescape("".join(pieces)).split()))]
    blocks = _without_marked(page, blocks)
    if not blocks:
        return ""
    n = len(page.tag)
    points, length, linked = [0.0] * n, [0] * n, [0] * n
    for node, text, links in blocks:
        own = _own_points(text, links)
        length[node] += len(text)
        linked[node] += min(links, len(text))
        at = page.parent[node] if page.tag[node] in PARAGRAPHS and node else node
        for share in (1, 0.5, 0.25):
            if at < 0:
                break
            points[at] += own * share
            at = page.parent[at]
    for i in range(n - 1, 0, -1):
        length[page.parent[i]] += length[i]
        linked[page.parent[i]] += linked[i]
    density = [x / y if y else 0 for x, y in zip(linked, length, strict=True)]
    score = [p * (1 - d) for p, d in zip(points, density, strict=True)]
    best, peak = _common_container(page, score)
    kept = [i == best for i in range(n)]
    for i in range(1, n):
        if page.parent[i] == page.parent[best] and length[i] and density[i] < 0.5 and (
                page.tag[page.parent[i]] not in ("html", "body") or page.tag[i] in HEADINGS or peak[i] >= HIGH_SHARE * max(score)):
            kept[i] = True
        kept[i] |= kept[page.parent[i]]
    return "\n\n".join(text for node, text, _ in blocks if kept[node])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_blocks(whole, "html"):
            texts = [main_text(source) for source in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its characters) for every row of ``pages``."""
    return map_batches(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), _extract,
                       "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
