"""Main text of web pages, by a linear-chain conditional random field over blocks of the page.

A block is a stretch of text without a block-level tag inside. Its features are the tags around it,
the words of their class and id names, and the look of the text. The field scores each block's
features and each pair of neighbouring labels, is trained on labelled pages, and labels a page's
blocks together by the Viterbi algorithm.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeworks.llm import words as W

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head iframe math noscript object script style svg template title".split())
#: Any other tag, or text, ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An open one of these ends when another begins.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SLOTS = 1 << 14
TRAINING_PAGES = 600
EPOCHS = 12


class Blocks(HTMLParser):
    """Collects the page's blocks as (text, tags and names around it, linked characters)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.found: list[tuple[str, tuple[str, ...], int]] = []
        self.text: list[str] = []
        self.hidden = self.links = self.linked = 0
        self.around: tuple[str, ...] | None = None

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            if self.around is None:
                self.around = tuple(name for _, names in self.open for name in names)
            self.found.append((text, self.around, self.linked))
        self.text, self.linked = [], 0

    def leave(self, at: int) -> None:
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[at:])
        del self.open[at:]
        self.around = None

    def end_head(self, whole: bool = False) -> None:
        """Close a head that is the innermost open tag, or with `whole` also one with open tags inside."""
        for at in range(0 if whole else max(0, len(self.open) - 1), len(self.open)):
            if self.open[at][0] == "head":
                self.leave(at)
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open and self.open[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
            self.leave(len(self.open) - 1)
        names = [tag]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += [f".{w}" for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())]
        self.open.append((tag, tuple(names)))
        self.hidden += tag in HIDDEN
        self.around = None

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.leave(at)
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self.end_head()
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def blocks(html: str | None) -> list[tuple[str, tuple[str, ...], int]]:
    """The blocks of a page in order; none for null and empty pages."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.found


def slots(found: list[tuple[str, tuple[str, ...], int]], cache: dict) -> list[list[int]]:
    """Feature slots of every block."""
    out, last = [], len(found) - 1
    for i, (text, around, linked) in enumerate(found):
        length = len(text)
        looks = (f"size{min(9, length.bit_length())}", f"ends{text[-1] in '.!?…'}", f"links{4 * linked // max(1, length)}",
                 f"digits{any(c.isdigit() for c in text[:40])}", f"copyright{'©' in text[:20]}", f"first{i == 0}", f"last{i == last}")
        if around not in cache:
            names = dict.fromkeys((*around, "in " + (around[-1] if around else ""), "bias"))
            cache[around] = [zlib.crc32(n.encode()) % SLOTS for n in names]
        for n in looks:
            if n not in cache:
                cache[n] = zlib.crc32(n.encode()) % SLOTS
        out.append(cache[around] + [cache[n] for n in looks])
    return out


class Field:
    """Weights of features for the label `main`, and of label pairs."""

    def __init__(self):
        self.weight = np.zeros(SLOTS)
        self.step = np.zeros((2, 2))

    def scores(self, features: list[list[int]]) -> list[float]:
        weight = self.weight
        return [float(weight[f].sum()) for f in map(np.array, features)]

    def labels(self, features: list[list[int]]) -> list[int]:
        """The likeliest labels of all blocks together."""
        if not features:
            return []
        (oo, om), (mo, mm) = self.step.tolist()
        other, main, back = 0.0, 0.0, []
        for i, score in enumerate(self.scores(features)):
            if i:
                from_other, from_main = (other + om, main + mm), (other + oo, main + mo)
                back.append((int(from_main[1] > from_main[0]), int(from_other[1] > from_other[0])))
                other, main = max(from_main), max(from_other)
            main += score
        label = [int(main > other)]
        for step in reversed(back):
            label.append(step[label[-1]])
        return label[::-1]

    def fit(self, pages: list[tuple[list[list[int]], list[int]]]) -> Field:
        """Maximise the likelihood of labelled pages by stochastic gradient steps."""
        random, seen, pair_seen = np.random.default_rng(5), np.full(SLOTS, 1e-2), np.full((2, 2), 1e-2)
        for _ in range(EPOCHS):
            for at in random.permutation(len(pages)).tolist():
                features, truth = pages[at]
                if not features:
                    continue
                main, pairs = self._expected(self.scores(features))
                slope = np.zeros(SLOTS)
                for f, y, p in zip(features, truth, main):
                    slope[f] += y - p
                here = np.flatnonzero(slope)
                slope = slope[here] - 1e-3 * self.weight[here]
                seen[here] += slope ** 2
                self.weight[here] += 0.3 * slope / np.sqrt(seen[here])
                pairs = -pairs
                np.add.at(pairs, (truth[:-1], truth[1:]), 1)
                pair_seen += pairs ** 2
                self.step += 0.1 * pairs / np.sqrt(pair_seen)
        return self

    def _expected(self, scores: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of `main` for each block, and expected counts of label pairs (forward-backward)."""
        step, n = np.exp(self.step), len(scores)
        local = np.exp(np.array([(0.0, max(-30.0, min(30.0, s))) for s in scores]))
        forward, backward = np.empty((n, 2)), np.ones((n, 2))
        forward[0] = local[0] / local[0].sum()
        for i in range(1, n):
            forward[i] = forward[i - 1] @ step * local[i]
            forward[i] /= forward[i].sum()
        pairs = np.zeros((2, 2))
        for i in range(n - 1, 0, -1):
            joint = forward[i - 1][:, None] * step * (local[i] * backward[i])
            pairs += joint / joint.sum()
            backward[i - 1] = step @ (local[i] * backward[i])
            backward[i - 1] /= backward[i - 1].sum()
        both = forward * backward
        return both[:, 1] / both.sum(1), pairs


def train(labelled: DataFrame) -> Field:
    """Fit the field on at most TRAINING_PAGES labelled pages (html, text), text being the main one.

    Blocks are matched with the lines of the given text in order; those that match are main text.
    """
    pages, cache = [], {}
    for row in labelled.select("html", "text").orderBy(F.xxhash64("html")).limit(TRAINING_PAGES).collect():
        found, lines, at, truth = blocks(row["html"]), (row["text"] or "").split("\n"), 0, []
        for text, _, _ in found:
            hit = at < len(lines) and text == lines[at]
            at += hit
            truth.append(int(hit))
        pages.append((slots(found, cache), truth))
    return Field().fit(pages)


def extract_main_text(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Main text of every page: its main blocks in page order, joined by line ends.

    Character references are decoded and white space within a block becomes one space. Returns page_id,
    url, text (empty if no block is main text, as for null and empty pages) and n_chars (code points).
    Repeated rows give repeated results; columns other than page_id, url and html are ignored.
    """
    field = pages.sparkSession.sparkContext.broadcast(train(labelled))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict = {}
        for part in W.slices(batches, "html"):
            texts = []
            for html in part.column("html"):
                found = blocks(html.as_py())
                texts.append("\n".join(b[0] for b, main in zip(found, field.value.labels(slots(found, cache))) if main))
                if len(cache) > 50_000:
                    cache.clear()
            yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(list(map(len, texts)), pa.int64())})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
