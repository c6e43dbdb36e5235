"""Main text of web pages: a recurrent network labels every block with the whole page in view."""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kakeibo.llm.page_layouts import drawn_page

#: Elements that end the running text; all others are part of a line.
BLOCK_TAGS = frozenset(
    "html body article aside section nav header footer main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr "
    "td th caption form fieldset legend label button select option blockquote pre figure figcaption address hr details summary title head".split()
)
#: Elements whose content is never text.
SILENT_TAGS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style noscript template svg textarea iframe title".split()}
PATH_SLOTS, WORD_SLOTS, HIDDEN = 96, 32, 20
#: Log-odds above which a block stays: a doubtful one does less harm than a gap in the article.
KEEP_ODDS = -1.0

_MARKUP = re.compile(r"<(?:!--|[!?]|/?([a-z][a-z0-9:-]*))", re.I)
#: A tag's end, or an attribute value in quotes; quotes elsewhere in a tag are plain characters.
_END_OR_VALUE = re.compile(r">|=\s*([\"'])")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ALSO_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def markup(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of every tag; comments and silent elements have no name.

    Each character is read a bounded number of times, whatever is left
    unclosed: a ``<`` without any ``>`` after it is text, and once a quoted
    value hides the rest of the page, quotes no longer hide a tag's end.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while (found := _MARKUP.search(page, at)) and (found.start() < last or found[0] == "<!--"):
        start, name = found.start(), (found[1] or "").lower()
        if found[0] == "<!--":
            end = page.find("-->", found.end())
            at = end + 3 if end >= 0 else len(page)
            yield start, at, False, "", ""
            continue
        at = found.end()
        while quotes and name:
            stop = _END_OR_VALUE.search(page, at)
            if stop and stop[0] == ">":
                at = stop.end()
                break
            at = page.find(stop[1], stop.end()) + 1 if stop else 0
            quotes = at > 0
        if not (quotes and name):
            at = page.find(">", found.end()) + 1
        rest = page[found.end() : at - 1]
        closes = page[start + 1] == "/"
        if name in SILENT_TAGS and not closes:
            end = SILENT_TAGS[name].search(page, at)
            at, name = end.end() if end else len(page), ""
        yield start, at, closes, name, rest


def page_blocks(page: str) -> list[tuple[list[str], str, float]]:
    """The leaf blocks of a page in order: tag path (``tag.class-words``), text, and the share of it in links.

    Character references are decoded and white space is one space.  Comments,
    scripts, styles and titles are left out.  Unclosed paragraphs, items and
    cells end where the next one begins; stray end tags are ignored.
    """
    blocks: list[tuple[list[str], str, float]] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []
    linked = at = link_from = 0
    in_link = False

    def close() -> None:
        nonlocal linked, link_from
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            blocks.append(([p for _, p in path], whole, min(1.0, linked / len(whole))))
        text.clear()
        linked = 0

    for start, end, ends, tag, rest in markup(page):
        if start > at:
            text.append(page[at:start])
            linked += in_link * (start - at)
        at = end
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCK_TAGS:
            close()
            if ends:
                last = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
                if last is not None:
                    del path[last:]
            elif tag != "hr":
                closes = _ALSO_CLOSES.get(tag, {"p"})
                while path and path[-1][0] in closes:
                    path.pop()
                names = " ".join(n.strip("\"'") for n in _NAMES.findall(rest))
                path.append((tag, f"{tag}.{names}" if names else tag))
    text.append(page[at:])
    close()
    return blocks


def _path_slots(step: str) -> list[int]:
    tag, _, names = step.partition(".")
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    return [zlib.crc32(x.encode()) % PATH_SLOTS for x in (f"<{tag}>", *words)]


def block_features(blocks: list[tuple[list[str], str, float]]) -> np.ndarray:
    """Tag path and words of each block, hashed, with its length and its share of links."""
    out = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + 3), np.float32)
    known: dict[str, list[int]] = {}
    for row, (path, text, linked) in zip(out, blocks):
        for step in path:
            if step not in known:
                known[step] = _path_slots(step)
            row[known[step]] = 1
        words = [zlib.crc32(w) % WORD_SLOTS for w in text.lower().encode().split()]
        row[PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = np.bincount(words, minlength=WORD_SLOTS) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, linked, 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class BlockLabeller:
    """A bidirectional LSTM over a page's blocks with a logistic output for each."""

    def __init__(self, seed: int = 1):
        draw, inputs = np.random.default_rng(seed), PATH_SLOTS + WORD_SLOTS + 3
        self.weights = [draw.normal(0, 0.1, (inputs + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in "fb"]
        self.weights.append(draw.normal(0, 0.1, (2 * HIDDEN + inputs, 1)).astype(np.float32))

    def _run(self, x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction (time, page, unit) and what training needs of each step."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        projected, out, steps = x @ w[:-HIDDEN], np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = projected[t] + h @ w[-HIDDEN:]
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g, before = np.tanh(z[:, 3 * HIDDEN :]), (h, c)
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            steps.append((i, f, o, g, c, *before))
        return out, steps

    @staticmethod
    def _flipped(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse, padding left at the end."""
        at = sizes[None, :] - 1 - np.arange(len(x))[:, None]
        return x[np.where(at >= 0, at, np.arange(len(x))[:, None]), np.arange(x.shape[1])[None, :]]

    def label(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-odds that each block (time, page) belongs to the article."""
        ahead, _ = self._run(x, self.weights[0])
        back, _ = self._run(self._flipped(x, sizes), self.weights[1])
        return (np.concatenate([ahead, self._flipped(back, sizes), x], 2) @ self.weights[2])[..., 0]

    def _back(self, x: np.ndarray, w: np.ndarray, steps: list, change: np.ndarray) -> np.ndarray:
        grad, dh, dc = np.zeros_like(w), 0.0, 0.0
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, c, h_before, c_before = steps[t]
            dh, wide = dh + change[t], np.tanh(c)
            dc = dc + dh * o * (1 - wide**2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * wide * o * (1 - o), dc * i * (1 - g**2)], 1)
            grad += np.concatenate([x[t], h_before], 1).T @ dz
            dh, dc = dz @ w[-HIDDEN:].T, dc * f
        return grad

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int, batch: int = 32, rate: float = 0.01) -> BlockLabeller:
        """Back-propagation through time with Adam steps."""
        draw = np.random.default_rng(2)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, rounds + 1):
            x, sizes, y = padded([pages[i] for i in draw.integers(0, len(pages), batch)])
            flipped = self._flipped(x, sizes)
            ahead, steps_a = self._run(x, self.weights[0])
            back, steps_b = self._run(flipped, self.weights[1])
            joint = np.concatenate([ahead, self._flipped(back, sizes), x], 2)
            error = (_sigmoid((joint @ self.weights[2])[..., 0]) - y) * (np.arange(len(x))[:, None] < sizes) / sizes.sum()
            change = error[..., None] * self.weights[2][:, 0]
            grads = [
                self._back(x, self.weights[0], steps_a, change[..., :HIDDEN]),
                self._back(flipped, self.weights[1], steps_b, self._flipped(change[..., HIDDEN : 2 * HIDDEN], sizes)),
                np.einsum("tbf,tb->f", joint, error)[:, None],
            ]
            for w, g, (m, v) in zip(self.weights, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                w -= (rate * min(1, 3 * (1 - step / rounds)) * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x, _ in pages])
    features, labels = np.zeros((sizes.max(), len(pages), pages[0][0].shape[1]), np.float32), np.zeros((sizes.max(), len(pages)), np.float32)
    for i, (x, y) in enumerate(pages):
        features[: len(x), i], labels[: len(x), i] = x, y
    return features, sizes, labels


def drawn_pages(count: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    draw = random.Random(seed)
    pages = [drawn_page(draw) for _ in range(count)]
    return [(block_features(blocks), np.array(labels)) for blocks, labels in pages if blocks]


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 4000, rounds: int = 1200) -> BlockLabeller:
    return BlockLabeller().fit(drawn_pages(pages, 4), rounds)


def main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract each page's article: its blocks in page order, one line each.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out.  Returns ``page_id``, ``url``, ``text``
    and ``n_chars`` (code points).  Null and empty pages, and pages without an
    article, have an empty text.  Rows are independent: repeated rows and null
    ids stay as they are, and an empty table gives an empty table.
    """
    model = trained_labeller()
    schema = f"page_id {pages.schema[id_col].dataType.simpleString()}, url string, text string, n_chars bigint"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [page_blocks(page or "") for page in part.column(2).to_pylist()]
                texts = [""] * len(part)
                order = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i]))
                for first in range(0, len(order), 32):
                    own = order[first : first + 32]
                    x, sizes, _ = padded([(block_features(found[i]), np.zeros(len(found[i]))) for i in own])
                    odds = model.label(x, sizes)
                    for column, i in enumerate(own):
                        texts[i] = "\n".join(text for (_, text, _), o in zip(found[i], odds[:, column]) if o > KEEP_ODDS)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
                )

    return pages.select(id_col, url_col, html_col).mapInArrow(extract, schema)
