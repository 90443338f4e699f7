"""Extract the main text of web pages with a tree-structured graphical model.

Each element of a page is content or not. Its tag, its names and its text speak for one
or the other, and so does its parent. Sum-product messages run up and down the tree and
give every element its probability of being content; the weights are learned from
labelled pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.labelled_pages import PAGES

#: A tag ends at the first ">" outside a quoted value; only a "=" begins one.
_INSIDE = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+"
#: Comments, markup declarations, elements that show no text of their own, and tags.
#: A drawing may end within its own tag; HTML's other elements can't.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_INSIDE}(?<=/)>"
    r"|<(script|style|noscript|template|svg|iframe|object|canvas|textarea|select|title|annotation|annotation-xml)(?=[\s/>])"
    rf"{_INSIDE}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_INSIDE})(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var img wbr br".split()
)
#: Elements of formulas: their text belongs to the element around the formula.
_MATH = frozenset(
    "math maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements that end when one of the second kind begins inside them.
_ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option", "optgroup"]),
}
#: Elements that an implied end doesn't reach through.
_CLOSED = frozenset(["ul", "ol", "dl", "table", "body", "html", "article", "section", "div", "td", "th", "blockquote"])


class Page:
    """A page's elements in order, each with its parent, and its pieces of text."""

    __slots__ = ("tags", "names", "parents", "pieces", "text", "linked", "open", "blocks", "closed")

    def __init__(self, source: str):
        self.tags, self.names, self.parents = ["html"], [""], [-1]
        self.pieces: list[tuple[int, str | None]] = []  # (element, text); None ends a block
        self.text, self.linked = [0], [0]
        #: Depths of open elements: by tag, those that end a line, and those that implied ends stop at.
        self.open: dict[str, list[int]] = {}
        self.blocks, self.closed = [0], [0]
        stack = [0]
        links = 0
        at = 0
        for found in _MARKUP.finditer(source):
            if found.start() > at:
                self._add(stack[-1], source[at : found.start()], links)
            at = found.end()
            tag = found[3]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in _MATH:
                if not found[2]:  # 1 over 2 is not 12
                    self.pieces.append((stack[-1], " "))
                continue
            if found[2]:
                links -= self._close(stack, tag)
                continue
            if tag in ("html", "body"):
                continue
            links -= self._imply_ends(stack, tag)
            if tag not in _INLINE:
                self.pieces.append((stack[-1], None))
            if tag == "br":
                self.pieces.append((stack[-1], " "))
            if tag in _VOID:
                continue
            attributes = found[4]
            self.tags.append(tag)
            self.names.append(" ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else "")
            self.parents.append(stack[-1])
            self.text.append(0)
            self.linked.append(0)
            self.open.setdefault(tag, []).append(len(stack))
            if tag not in _INLINE:
                self.blocks.append(len(stack))
            if tag in _CLOSED:
                self.closed.append(len(stack))
            stack.append(len(self.tags) - 1)
            links += tag == "a"
        self._add(stack[-1], source[at:], links)

    def _add(self, element: int, text: str, links: int) -> None:
        self.pieces.append((element, text))
        size = len(text) if not text.isspace() else 0
        self.text[element] += size
        self.linked[element] += size if links else 0

    def _end(self, stack: list[int], depth: int) -> int:
        """End all open elements from a depth on; returns how many of them are links."""
        links = 0
        while len(stack) > depth:
            tag = self.tags[stack.pop()]
            self.open[tag].pop()
            for depths in (self.blocks, self.closed):
                if depths[-1] == len(stack):
                    depths.pop()
            if tag not in _INLINE:
                self.pieces.append((stack[-1], None))
            links += tag == "a"
        return links

    def _close(self, stack: list[int], tag: str) -> int:
        """End the innermost open element of this tag; a stray end tag does nothing."""
        depths = self.open.get(tag)
        if not depths or (tag in _INLINE and self.blocks[-1] > depths[-1]):
            return 0
        return self._end(stack, depths[-1])

    def _imply_ends(self, stack: list[int], tag: str) -> int:
        depth = max((self.open[t][-1] for t, ends in _ENDED_BY.items() if tag in ends and self.open.get(t)), default=0)
        return self._end(stack, depth) if depth and depth >= self.closed[-1] else 0


def _parts(names: str) -> set[str]:
    return {w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()) if len(w) > 1}


def features(page: Page) -> list[list[str]]:
    """What speaks for or against each element."""
    text, linked = page.text.copy(), page.linked.copy()
    for i in range(len(text) - 1, 0, -1):
        text[page.parents[i]] += text[i]
        linked[page.parents[i]] += linked[i]
    out = []
    for i, tag in enumerate(page.tags):
        size = text[i]
        own = [f"tag {tag}", f"size {min(len(bin(size)) // 3, 4)}", f"links {min(4 * linked[i] // size, 3) if size else '-'}"]
        if page.names[i]:
            own += [f"name {w}" for w in _parts(page.names[i])]
        out.append(own)
    # Text beside an article is seldom part of it.
    out[0].append("with article" if "article" in page.tags or "main" in page.tags else "without article")
    return out


class Model:
    """Weights of features and of parent and child; positive ones speak for content."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        #: log potential of (parent, child), each 0 for other matter and 1 for content
        self.pair = np.zeros((2, 2))

    def marginals(self, parents: list[int], scores: list[float]) -> tuple[list[float], np.ndarray]:
        """Probability of content for each element, and the expected count of each pair."""
        (oo, oc), (co, cc) = np.exp(self.pair).tolist()
        n = len(parents)
        up_other, up_content = [1.0] * n, [1.0] * n
        send_other, send_content = [1.0] * n, [1.0] * n
        own = [np.exp(min(max(s, -30.0), 30.0)) for s in scores]
        for i in range(n - 1, -1, -1):  # upward: children stand after their parents
            a, b = up_other[i], up_content[i] * own[i]
            total = a + b
            up_other[i], up_content[i] = a, b = a / total, b / total
            if i:
                p = parents[i]
                x, y = oo * a + oc * b, co * a + cc * b
                # As shares of their sum, so that the product of very many neither over- nor underflows.
                send_other[i], send_content[i] = x, y = x / (x + y), y / (x + y)
                up_other[p] *= x
                up_content[p] *= y
                if up_other[p] + up_content[p] < 1e-200:
                    up_other[p] *= 1e200
                    up_content[p] *= 1e200
        content = [0.0] * n
        content[0] = up_content[0]
        pairs = np.zeros((2, 2))
        for i in range(1, n):  # downward: the parent's belief without this child's message
            p = content[parents[i]]
            x, y = (1 - p) / send_other[i], p / send_content[i]
            a, b = up_other[i], up_content[i]
            joint = (x * oo * a, x * oc * b, y * co * a, y * cc * b)
            total = sum(joint)
            content[i] = (joint[1] + joint[3]) / total
            pairs += np.array(joint).reshape(2, 2) / total
        return content, pairs

    def read(self, page: Page) -> list[float]:
        get = self.weights.get
        return self.marginals(page.parents, [sum(get(f, 0.0) for f in own) for own in features(page)])[0]


def train(pages: tuple[str, ...] = PAGES, rounds: int = 900, rate: float = 0.1, decay: float = 0.0005) -> Model:
    """Fit the model to pages in which ``data-main`` marks the elements with the main text.

    Elements within a marked one are content, up to one with ``data-other``. Each round
    moves the weights by the difference between the marked and the expected counts.
    """
    examples = []
    for source in pages:
        page = Page(re.sub(r"\sdata-(main|other)\b", r' id="mark-\1"', source))
        truth = [int(re.search(r"<body[^>]*\sdata-main", source) is not None)] + [0] * (len(page.tags) - 1)
        for i in range(1, len(truth)):
            truth[i] = 1 if "mark-main" in page.names[i] else 0 if "mark-other" in page.names[i] else truth[page.parents[i]]
            page.names[i] = re.sub(r"mark-(main|other)", "", page.names[i]).strip()
        examples.append((page.parents, features(page), truth))
    model = Model()
    for _ in range(rounds):
        change: dict[str, float] = {}
        pair = np.zeros((2, 2))
        for parents, found, truth in examples:
            content, expected = model.marginals(parents, [sum(model.weights.get(f, 0.0) for f in own) for own in found])
            for own, t, p in zip(found, truth, content, strict=True):
                for f in own:
                    change[f] = change.get(f, 0.0) + t - p
            for i in range(1, len(truth)):
                pair[truth[parents[i]], truth[i]] += 1
            pair -= expected
        for f, c in change.items():
            w = model.weights.get(f, 0.0)
            model.weights[f] = w + rate * (c / (1 + len(examples) ** 0.5) - decay * len(examples) * w)
        model.pair += rate * pair / sum(len(t) for _, _, t in examples)
    return model


def main_text(source: str, model: Model) -> str:
    """The page's main text: one line for each block, with character references decoded."""
    page = Page(source)
    content = model.read(page)
    blocks: list[str] = []
    block: list[str] = []
    for element, text in [*page.pieces, (0, None)]:
        if text is not None:
            if content[element] > 0.5:
                block.append(text)
        elif block:
            line = _SPACE.sub(" ", html.unescape("".join(block))).strip()
            if line:
                blocks.append(line)
            block = []
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, source: str = "html", labelled: tuple[str, ...] = PAGES) -> DataFrame:
    """Add ``text`` (the main text) and ``n_chars`` (its code points) to every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. A null or empty page, and one without main text, gives an
    empty text. Columns of these names are replaced; all others are kept.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train(labelled))

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", shared.value) for x in column], pa.string())

    return pages.withColumn("text", extract(F.col(source))).withColumn("n_chars", F.length("text").cast("long"))
