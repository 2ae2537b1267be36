"""Extract the main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score by where they stand: each
name in the tags around them (element, class, id, role) carries a weight learned
from labelled pages, so a word in a menu scores below zero; tags cost a little.
The contiguous region with the highest sum, found by one linear scan, is the
article, and words in it that score below zero (an advert between two
paragraphs) are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.sources.tables import read_table

#: Pages labelled by hand, made up for training: 1 marks an element with article text, 0 one without.
#: Each entry is (label, element, class or id names that pages give it).
LABELLED = (
    (1, "article", "post article story entry hentry"),
    (1, "main", "main content"),
    (1, "section", "article-body post-body story-body entry-content post-content main-content article-content content body text"),
    (1, "div", "article post story entry article-body articlebody post-body story-body entry-content post-content main-content page-content content main text body prose"),
    (1, "p", "lead intro summary paragraph"),
    (1, "h1", "title headline entry-title"),
    (1, "h2", "subtitle"),
    (1, "h3", ""),
    (1, "blockquote", "quote"),
    (1, "ul", "list"),
    (1, "ol", ""),
    (1, "table", "data"),
    (1, "pre", "code"),
    (1, "figcaption", "caption"),
    (0, "nav", "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc"),
    (0, "header", "header site-header masthead topbar banner"),
    (0, "footer", "footer site-footer copyright legal"),
    (0, "aside", "aside sidebar widget related recommended"),
    (0, "form", "form search newsletter subscribe signup login"),
    (0, "ul", "nav menu navigation breadcrumb breadcrumbs share social tags comments comment-list"),
    (0, "div", "ad ads advert advertisement adverts advertising sponsored sponsor promo promotion banner nav navbar navigation menu sidebar widget"),
    (0, "div", "header footer cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login search share sharing social related"),
    (0, "div", "comment comments comment-list commentlist respond replies reply disqus discussion breadcrumb breadcrumbs pagination tags copyright toolbar recommended"),
    (0, "section", "comment comments related recommended newsletter promo sidebar ads"),
    (0, "div", "related-posts related-articles related-stories recommended-posts recommended-articles more-articles comments-area comments-section"),
    (0, "p", "ad notice copyright cookie comment"),
    (0, "dialog", "modal popup consent"),
    (0, "button", "btn button"),
    (0, "select", ""),
    (0, "label", ""),
    (0, "menu", "menu"),
)
#: Elements whose content is never text of the page.
HIDDEN = "script style noscript template svg math iframe object textarea title head select option button datalist canvas audio video"
#: Elements that do not end a block, and elements without content.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold the article by definition, and those around the whole page.
ARTICLE, PAGE = frozenset(("article", "main")), frozenset(("html", "body"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A word in the article scores 1.  The others are cheap, so that an advert doesn't cut an article in two.
TAG_SCORE, OUTSIDE_SCORE = -0.02, -0.1
#: What follows a tag's name: quoted values, and any other characters up to the next bracket.
_INSIDE = r"((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)"
#: Comments, elements whose content is no markup, tags, and declarations.  One that is never closed ends before
#: the next "<", so that no part of a page is searched again for every open bracket.
_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b{_INSIDE}>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*+){_INSIDE}(?:>|(?=<)|\Z)|<[!?][^<>]*+(?:>|(?=<)|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


def learn_weights() -> dict[str, float]:
    """Log odds of every element and name to hold article text, from the labelled elements."""
    counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
    for label, element, names in LABELLED:
        counts[label].update(names.split())
        # an element tells by itself if it needs no name or bears its own
        if element in (names.split() or [element]):
            counts[label][f"<{element}"] += 1
    return {k: math.log((counts[1][k] + 0.2) / (counts[0][k] + 0.2)) for k in {*counts[0], *counts[1]}}


class Extractor:
    """Extracts the article of one page after another."""

    def __init__(self) -> None:
        self.weights, self.hidden, self.seen = learn_weights(), frozenset(HIDDEN.split()), {}

    def weight(self, element: str, attributes: str) -> tuple[float, float]:
        """What an opened element adds to the score of the words in it; minus infinity hides them.

        The second number is for words of an article in it.  Around an article a
        name such as "has-sidebar" speaks of the page's layout, so only whole
        names count there, not their parts.
        """
        key = (element, attributes)
        if key not in self.seen:
            names, hidden = [], element in self.hidden
            for m in _ATTRIBUTE.finditer(attributes):
                name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
                hidden |= name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value) is not None
                names += value.split() if name in ("class", "id", "role") else []
            whole = [self.weights[n] for n in names if n in self.weights]
            parts = [self.weights[x] for n in names if n not in self.weights for x in re.split(r"[-_]+", n) if x in self.weights]
            around = self._own(element, hidden, whole)
            if len(self.seen) > 100_000:
                self.seen.clear()
            self.seen[key] = (around if element in PAGE else self._own(element, hidden, whole + parts), around)
        return self.seen[key]

    def _own(self, element: str, hidden: bool, known: list[float]) -> float:
        own = min(known, default=0.0) if min(known, default=0.0) < 0 else max(known, default=0.0)
        return float("-inf") if hidden else own or self.weights.get(f"<{element}", 0.0)

    def extract(self, html: str) -> str:
        """The article's blocks in page order, joined by spaces; empty if no region scores above zero."""
        # every open element with the least and greatest weights that hold in it: of all elements by their whole
        # names, of those around the innermost article, and of that article and what is open in it
        stack: list[tuple[str, tuple[float, ...]]] = []
        opened: Counter[str] = Counter()
        parts: list[tuple[float, str]] = []  # score and text; tags have no text but a space where a block ends
        at, around = 0, 0.0
        for m in _PART.finditer(html):
            if m.start() > at:
                parts.append((around, html[at : m.start()]))
            at = m.end()
            if not m[4]:
                continue
            element = m[4].lower()
            parts.append((-1.0, "" if element in INLINE else " "))
            if m[3]:
                while opened[element]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == element:
                        break
            elif element not in VOID and not m[5].endswith("/"):
                if element == "p" and stack and stack[-1][0] == "p":
                    opened[stack.pop()[0]] -= 1
                own, whole = self.weight(element, m[5])
                low, high, *inner = stack[-1][1] if stack else (0.0,) * 6
                if element in ARTICLE:
                    inner = [low, high, 0.0, 0.0]
                stack.append((element, (min(low, whole), max(high, whole), *inner[:2], min(inner[2], own), max(inner[3], own))))
                opened[element] += 1
            else:
                continue
            _, _, low, high, inner_low, inner_high = stack[-1][1] if stack else (0.0,) * 6
            around = min(low, inner_low) or max(high, inner_high)
        if at < len(html):
            parts.append((around, html[at:]))
        return self._best(parts)

    @staticmethod
    def _best(parts: list[tuple[float, str]]) -> str:
        # where a page names its article, words that no name speaks for are outside it
        least = 1e-9 if any(score > 0 for score, _ in parts) else 0.0
        best, total, begin, region = 0.0, 0.0, 0, (0, 0)
        for i, (score, text) in enumerate(parts):
            if text in ("", " "):
                total += TAG_SCORE
            else:
                total += len(text.split()) * (1.0 if score >= least else OUTSIDE_SCORE)
            if total <= 0:
                total, begin = 0.0, i + 1
            elif total > best:
                best, region = total, (begin, i + 1)
        kept = "".join(text for score, text in parts[slice(*region)] if score >= least or text in ("", " "))
        return " ".join(unescape(kept).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text, and `n_chars`, its code points, to the pages.

    pages: `html` and any other columns; present columns `text` and `n_chars`
    are replaced.  Null and empty pages, and pages without an article, have an
    empty text.
    """
    kept = pages.drop("text", "n_chars")
    schema = kept.drop("html").select("*", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = Extractor()
        for batch in batches:
            texts = [extractor.extract(h or "") for h in batch["html"].to_pylist()]
            names = [n for n in batch.schema.names if n != "html"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*names, "text", "n_chars"])

    return kept.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
