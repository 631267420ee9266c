"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score by the kind of element that they
stand in, tags score negative, and one linear scan finds the contiguous run with the highest
sum: dense prose outweighs its few tags, and link lists and boxes do not. The weights are
learned from pages that label their own article with an ``article`` or ``main`` element; the
labels themselves are not used as evidence, so unlabelled pages are read alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.llm.arrow_text import add_columns, blocks

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|noscript|svg|iframe|textarea|title|select|annotation|annotation-xml)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[!?/][^>]*>?
    |[^<]+|<""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
#: Elements that run on in the same line of text, formulas included; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark object param q s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LABELS = frozenset(("article", "main"))
#: Elements that never hold the article's own text.
ASIDE_TAGS = frozenset("nav footer aside button menu dialog head".split())
#: Words of class, id and role names that speak against an element, as does the tag ``form``.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form login masthead menu "
    "nav navbar navigation newsletter notice popup promo related replies reply search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
#: Those that also speak against a part of a line.
ADVERTS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
ASIDE = "aside"
#: Scores where nothing was learned: per word, and per tag.
WORD, TAG = 1.0, -0.25
#: If leaving out the elements with such names left less than this part of their words, the names mean nothing on the page.
LEAST_REST = 0.02


def _names(attributes: str) -> list[str]:
    """The words of an element's class, id and role names."""
    return sorted({w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", m.lower()) if w})


def _kind(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's kind, its tag and names, and whether its names speak against it."""
    names = _names(attributes) if attributes else []
    return ".".join([tag, *names[:3]]), tag not in ("html", "body") and (tag == "form" or not ASIDE_NAMES.isdisjoint(names))


@dataclass
class Outline:
    """The elements of a page, numbered as they open; 0 stands for the page itself."""

    parents: list[int] = field(default_factory=lambda: [0])
    named: list[bool] = field(default_factory=lambda: [False])
    headings: list[tuple[str, int]] = field(default_factory=list)

    def add(self, parent: int, named: bool) -> int:
        self.parents.append(parent)
        self.named.append(named)
        return len(self.parents) - 1

    def left_out(self, words: list[int]) -> list[bool]:
        """Whether each element is, or lies in, one whose name speaks against it. ``words`` has the length of each element's own text.

        An element around the page's main heading is a wrapper of the article, whatever its name and size.
        The main heading is the first of the highest rank, if possible one outside such elements.
        """
        inside = [False] * len(self.parents)
        for i in range(1, len(inside)):
            inside[i] = self.named[i] or inside[self.parents[i]]
        wrappers = {0}
        if self.headings:
            _, _, _, at = min((tag, inside[i], order, i) for order, (tag, i) in enumerate(self.headings))
            while at:
                wrappers.add(at)
                at = self.parents[at]
        out = [False] * len(self.parents)
        for i in range(1, len(out)):
            out[i] = out[self.parents[i]] or self.named[i] and i not in wrappers
        dropped = sum(n for n, gone in zip(words, out) if gone)
        return out if sum(words) - dropped >= LEAST_REST * dropped else [False] * len(out)


def read(html: str) -> list[tuple[str, str, bool]]:
    """The page's text and tags in order: (kind of element, text or empty for a tag, inside a labelled article).

    Whatever is beside the article has the kind ``aside``. Inline tags are skipped, ``br`` is a space.
    """
    outline = Outline()
    found = list(_walk(html, outline))
    if not any(outline.named):
        return [token[:3] for token in found]
    words, headings = [0] * len(outline.parents), {i for _, i in outline.headings}
    for kind, text, _, element in found:
        if text and kind != ASIDE and element not in headings:
            words[element] += len(text.split())
    out = outline.left_out(words)
    return [(ASIDE if out[element] else kind, text, inside) for kind, text, inside, element in found]


def _walk(html: str, outline: Outline) -> Iterator[tuple[str, str, bool, int]]:
    """Text and tags as in ``read``, with the number of the element around them, which is added to the outline."""
    stack: list[tuple[str, str, bool, int]] = [("", "", False, 0)]
    labelled = 0
    for match in TOKEN.finditer(html):
        closing, tag, attributes = match[2], match[3], match[4]
        if tag is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                yield (stack[-1][1], text, labelled > 0, stack[-1][3])
            continue
        tag = tag.lower()
        inline = tag in INLINE
        if tag == "br":
            yield (stack[-1][1], " ", labelled > 0, stack[-1][3])
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if at is not None and not (inline and any(t not in INLINE for t, *_ in stack[at + 1 :])):
                labelled -= sum(t in LABELS for t, *_ in stack[at:])
                del stack[at:]
        elif inline:
            # Of these, only those that open or might be in an advert matter; the others leave no trace.
            advert = bool(attributes) and tag not in VOID and not ADVERTS.isdisjoint(_names(attributes))
            if advert or tag not in VOID and stack[-1][0] == tag:
                stack.append((tag, stack[-1][1], stack[-1][2], outline.add(stack[-1][3], advert)))
        elif tag not in VOID:
            top = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE)
            if stack[top][0] in ("p", "li", "dt", "dd", "option", "td", "th", "tr") and stack[top][0] in (tag, "p"):
                del stack[top:]
            if tag == "body" and stack[-1][0] == "head":
                stack.pop()
            kind, against = _kind(tag, attributes)
            beside = tag in ASIDE_TAGS or stack[-1][2] or tag == "header" and not labelled
            element = outline.add(stack[-1][3], against)
            if tag in HEADINGS and not beside:
                outline.headings.append((tag, element))
            stack.append((tag, ASIDE if beside else kind, beside, element))
            labelled += tag in LABELS
        if not inline:
            yield (tag, "", labelled > 0, stack[-1][3])


def best_run(scores: np.ndarray) -> tuple[int, int]:
    """Begin and end of the contiguous run with the highest sum; the longest of equals; empty if none is positive."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    lowest = np.minimum.accumulate(sums)
    gains = sums - lowest
    end = len(gains) - 1 - int(gains[::-1].argmax())
    if gains[end] <= 0:
        return 0, 0
    return int((sums[: end + 1] == lowest[end]).argmax()), end


def _score(kind: str, text: str, weights: dict[str, float]) -> float:
    """A tag's or text's score. Boxes beside the article are left out anyway, so their texts cost as little as a tag and their tags nothing."""
    if kind == ASIDE:
        return TAG if text else 0.0
    return weights.get(kind, WORD) * len(text.split()) if text else weights.get(f"<{kind}>", TAG)


def main_text(html: str, weights: dict[str, float]) -> str:
    """The article's blocks, one per line, with white space inside a block as one space."""
    tokens = read(html)
    begin, end = best_run(np.array([_score(kind, text, weights) for kind, text, _ in tokens]))
    lines, block = [], []
    for kind, text, _ in [*tokens[begin:end], ("", "", False)]:
        if text:
            if kind != ASIDE and weights.get(kind, WORD) > 0:
                block.append(text)
        elif block:
            lines.append(" ".join(unescape("".join(block)).split()))
            block = []
    return "\n".join(line for line in lines if line)


def train(pages: DataFrame, html_col: str = "html", sample_pages: int = 2000, most_kinds: int = 5000) -> dict[str, float]:
    """Scores per word of each kind of element, and per tag, from pages that label their article.

    A bounded sample of about ``sample_pages`` such pages is read. A word scores the log odds
    that words of its kind of element are inside the article; a tag scores between a
    twentieth and a half below zero, less the more often it is outside.
    """
    labelled = pages.where(F.lower(html_col).rlike("<(article|main)[ >]")).select(html_col)
    share = sample_pages / max(labelled.count(), 1)
    draw = F.pmod(F.xxhash64(html_col), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, html_col):
            found: Counter = Counter()
            for html in batch[html_col].to_pylist():
                for kind, text, inside in read(html or ""):
                    if kind not in LABELS and kind != ASIDE:
                        found[kind if text else f"<{kind}>", inside] += len(text.split()) if text else 1
            keys = list(found)
            yield pa.RecordBatch.from_pydict(
                {
                    "kind": pa.array([k for k, _ in keys], pa.string()),
                    "inside": pa.array([found[k] if k[1] else 0 for k in keys], pa.int64()),
                    "outside": pa.array([0 if k[1] else found[k] for k in keys], pa.int64()),
                }
            )

    counts = (
        labelled.where(draw < share)
        .mapInArrow(count, "kind string, inside long, outside long")
        .groupBy("kind")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .orderBy(F.desc(F.col("inside") + F.col("outside")), "kind")
        .limit(most_kinds)
        .collect()
    )
    odds = {r["kind"]: float(np.clip(np.log((r["inside"] + 1) / (r["outside"] + 1)), -4, 4)) for r in counts}
    scores = {k: float(np.clip(-0.25 + v / 16, -0.5, -0.05)) if k[:1] == "<" else v for k, v in odds.items()}
    return scores


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to the columns ``keep`` (default: all but the html).

    Every whole page is read. A null or empty page, and one without any prose, has the text ``''``.
    """

    def derive(values: pa.Array) -> dict:
        texts = [main_text(html or "", weights) for html in values.to_pylist()]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    return add_columns(pages, html_col, keep, "text string, n_chars long", lambda: derive)
