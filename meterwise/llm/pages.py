"""Main text of web pages.

A page is read as a flat row of text blocks. A small decision tree tells the article's
blocks from menus, notices and the like by the words and the share of linked words of a
block and its two neighbours (Kohlschütter et al., "Boilerplate Detection using Shallow
Text Features", 2010), and by what the page's markup says about where the block stands.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[!?/][^>]*>)""")
_UNQUOTED = re.compile(r"[^>]*>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=$|[\s=/])|display\s*:\s*none""", re.I)

# Elements whose content isn't text of the page.
_SKIPPED = frozenset("script style noscript template title svg iframe textarea select object canvas".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_ASIDE = frozenset("nav footer aside form button menu dialog header".split())
_MAIN = frozenset(("article", "main"))
# Words in class, id and role names that mark what stands beside the article.
_ASIDE_NAMES = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion "
    "recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
# Words that may stand beside them in one name; others give it another sense, as in "related-work" or "with-sidebar".
_PLAIN_NAMES = frozenset(
    "a area article articles b bar block body bottom box button buttons container content header icons inner item items left links list main "
    "media page panel post posts primary right secondary section site text thread title top wrap wrapper".split()
)
# Elements that one end tag closes at most; deeper nesting is broken markup.
_DEEPEST = 512

# Labelled blocks of pages that mark no article, made up: words and linked share of the block
# before, of the block and of the block after, and whether the block belongs to the main text.
LABELLED = [
    (0, 0.0, 2, 1.0, 1, 1.0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 0), (1, 1.0, 4, 1.0, 60, 0.0, 0), (4, 1.0, 60, 0.0, 80, 0.1, 1),
    (60, 0.0, 80, 0.1, 45, 0.0, 1), (80, 0.1, 9, 0.0, 50, 0.0, 1), (9, 0.0, 50, 0.0, 5, 0.8, 1), (50, 0.0, 5, 0.8, 3, 1.0, 0),
    (5, 0.8, 3, 1.0, 6, 0.0, 0), (3, 1.0, 6, 0.0, 0, 0.0, 0), (1, 1.0, 8, 0.0, 70, 0.0, 1), (40, 0.0, 30, 0.9, 2, 1.0, 0),
    (3, 1.0, 7, 0.1, 2, 1.0, 0), (0, 0.0, 25, 0.0, 0, 0.0, 1), (4, 0.0, 18, 0.0, 6, 0.0, 1), (12, 0.0, 2, 0.0, 30, 0.0, 1),
    (1, 1.0, 20, 0.0, 20, 0.0, 1), (20, 0.0, 20, 0.0, 1, 1.0, 1), (45, 0.1, 33, 0.0, 2, 1.0, 1), (20, 0.0, 1, 1.0, 1, 1.0, 0),
]


def training_rows() -> np.ndarray:
    """``LABELLED`` with two more features: set aside by markup, and 0: no article marked, 1: outside it, 2: inside.

    Where a page marks its article, the mark settles what a block's words leave open; what
    is set aside is never part of it.
    """
    return np.array([(*row[:-1], aside, marked, (row[-1], 0, 1)[marked] * (not aside)) for row in LABELLED for aside in (0, 1) for marked in (0, 1, 2)], float)


def _tree(rows: np.ndarray, depth: int):
    """A decision tree over rows whose last column is the label: a label, or (column, limit, low, high)."""
    labels = rows[:, -1]
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = None
    for column in range(rows.shape[1] - 1):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] < limit
            impure = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impure < best[0] - 1e-12:
                best = impure, column, limit, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, float(limit), _tree(rows[low], depth - 1), _tree(rows[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree():
    """The tree fitted to ``training_rows``."""
    return _tree(training_rows(), depth=6)


def _belongs(features: tuple) -> bool:
    node = trained_tree()
    while not isinstance(node, bool):
        column, limit, low, high = node
        node = low if features[column] < limit else high
    return node


def _set_aside(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element's name or attributes say that it isn't part of the article."""
    if tag in _ASIDE and not (tag == "header" and in_main):
        return True
    if not attributes or tag in ("html", "body") or tag in _MAIN and not in_main and "comment" not in attributes.lower():
        return False
    for name in " ".join(filter(None, (x for m in _NAMES.finditer(attributes) for x in m.groups()))).split():
        words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())) - {""}
        if words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLAIN_NAMES:
            return True
    return bool(_HIDDEN.search(attributes))


def blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """The page's text blocks in order: (text, words, linked share, set aside, in an article).

    What holds the article is never set aside. Of several articles that is the one in the
    fewest elements set aside, then the one with the most words; readers' comments may be
    articles too.
    """
    found, parts, linked = [], [], []
    # (tag, places of the elements set aside, the article and what is set aside around it, in a link)
    stack: list[tuple[str, tuple[int, ...], tuple[int, tuple[int, ...]] | None, bool]] = [("", (), None, False)]
    opened, last = 0, page.rfind(">")

    def close_block() -> None:
        words = "".join(parts).split()
        if words:
            share = min(1.0, len("".join(linked).split()) / len(words))
            found.append((" ".join(words), len(words), share, stack[-1][1], stack[-1][2]))
        parts.clear()
        linked.clear()

    def close(tag: str) -> None:
        for i in range(len(stack) - 1, max(0, len(stack) - _DEEPEST), -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            if tag in _INLINE and stack[i][0] not in _INLINE or tag in ("p", "li") and stack[i][0] in ("ul", "ol", "table", "div", "article", "section"):
                return

    at = 0
    while at < len(page):
        mark = page.find("<", at)
        match = _TAG.match(page, mark) if 0 <= mark < last else None
        if 0 <= mark < last and not match and page[mark + 1 : mark + 2].isalpha():
            match = _UNQUOTED.match(page, mark)  # a quote that is never closed
        end = mark if match else (mark + 1 if mark >= 0 else len(page))
        if end > at:
            text = html.unescape(page[at:end])
            parts.append(text)
            if stack[-1][3]:
                linked.append(text)
        if not match:
            at = end
            continue
        at = match.end()
        if match[0] == "<!--":
            stop = page.find("-->", at)
            at = stop + 3 if stop >= 0 else len(page)
            continue
        if match.re is _UNQUOTED or not match[2]:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in _SKIPPED and not closing:
            if tag == "svg" and match[3].endswith("/"):
                continue  # an empty drawing; the other tags stay open in spite of a slash
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in _INLINE:
            close_block()
        if closing:
            close(tag)
        elif tag not in _VOID:
            if tag in ("p", "li", "a"):
                close(tag)
            _, aside, article, in_link = stack[-1]
            opened += 1
            if _set_aside(tag, match[3], article is not None) and len(aside) < _DEEPEST:
                aside = (*aside, opened)
            stack.append((tag, aside, (opened, aside) if tag in _MAIN else article, in_link or tag == "a"))
    close_block()
    sizes: dict[tuple[int, tuple[int, ...]], int] = {}
    for _, words, _, _, article in found:
        if article:
            sizes[article] = sizes.get(article, 0) + words
    around = set(min(sizes, key=lambda article: (len(article[1]), -sizes[article]))[1]) if sizes else set()
    return [(text, words, share, not around.issuperset(aside), article is not None) for text, words, share, aside, article in found]


def main_text(page: str | None) -> str:
    """The blocks of the article, joined by empty lines; an empty text for a null or empty page."""
    rows = blocks(page or "")
    marked = any(in_main and not aside for *_, aside, in_main in rows)
    none = ("", 0, 0.0, False, False)
    kept = []
    for before, row, after in zip([none, *rows], rows, [*rows[1:], none]):
        text, words, share, aside, in_main = row
        if _belongs((before[1], before[2], words, share, after[1], after[2], aside, (1 + in_main) if marked else 0)):
            kept.append(text)
    return "\n\n".join(kept)


def extracted(pages: DataFrame) -> DataFrame:
    """Every page's main text: (page_id, url, text, n_chars).

    Character references are decoded and white space within a block becomes one space. A
    null or empty page, or one without an article, has an empty text; repeated rows each
    have theirs.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
