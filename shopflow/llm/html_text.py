"""Main text of web pages, chosen block by block by a small recurrent network."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags that never hold text for readers, and void tags, which have no end tag.
SILENT = {"script", "style", "noscript", "template", "svg", "head", "iframe", "object", "textarea", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags inside a line of text; every other tag starts a new block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Tags that an opening tag of the same group ends where the page left out the end tag.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Names of tags, classes and ids that mark page furniture and main text; they label the training pages.
FURNITURE = {
    "nav", "header", "footer", "aside", "form", "menu", "ad", "ads", "advert", "advertisement", "banner", "sidebar", "comment", "comments",
    "cookie", "notice", "promo", "share", "social", "related", "breadcrumb", "breadcrumbs", "subscribe", "newsletter", "sponsor", "button", "dialog",
}
MAIN = {"article", "main", "content", "post", "entry", "story", "body-text"}
# Words from which a block counts as running text, where no name tells the main text.
RUNNING_WORDS = 12

PATH_SIZE, WORD_SIZE, HIDDEN = 64, 32, 12
MAX_TRAINING_PAGES = 300
PASSES, BATCH_PAGES, RATE = 12, 16, 0.02

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

Block = tuple[str, tuple[str, ...]]


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, each with the names of the tags, classes and ids around it."""
    found: list[Block] = []
    text: list[str] = []
    stack: list[tuple[str, tuple[str, ...]]] = []

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((joined, tuple(n for _, names in stack for n in names)))
        text.clear()

    at = 0
    while match := _TOKEN.match(page, at):
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            if match[0][0] != "<" or match[0] == "<":
                text.append(match[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        flush()
        if closing:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag in SILENT:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>|<body\b" if tag == "head" else rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = len(page) if end is None else end.start() if end[0][1] != "/" else end.end()
        elif tag not in VOID and not attributes.endswith("/"):
            if stack and stack[-1][0] in SELF_ENDING.get(tag, ()):
                stack.pop()
            named = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split()
            stack.append((tag, (tag, *named)))
    flush()
    return found


def features(found: list[Block]) -> np.ndarray:
    """One row per block: hashed names around it (the nearest count most), hashed words, and its length."""
    rows = np.zeros((len(found), PATH_SIZE + WORD_SIZE + 2), dtype=np.float32)
    for row, (text, names) in zip(rows, found):
        for depth, name in enumerate(reversed(names)):
            row[_slot(name, PATH_SIZE)] += 1 / (1 + 0.2 * depth)
        words = text.split(" ")
        for word in words:
            row[PATH_SIZE + _slot(word.lower(), WORD_SIZE)] += 1
        row[PATH_SIZE:-2] *= 0.3 / len(words)
        row[-2:] = np.log1p(len(words)) / 4, 1
    return rows


def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def is_main(names: tuple[str, ...]) -> bool:
    """Training label of a block: inside main text and not inside furniture within it."""
    return not FURNITURE.intersection(names) and bool(MAIN.intersection(names))


def main_blocks(found: list[Block], pages_with: Counter) -> np.ndarray:
    """Training labels of a page's blocks.

    Where no name marks the main text, it is the element that holds most words
    of running text. ``pages_with`` counts the training pages that hold a
    text: furniture repeats from page to page, main text does not.
    """
    named = np.array([is_main(names) for _, names in found])
    if named.any():
        return named
    own = [not FURNITURE.intersection(names) and pages_with[text] < 2 for text, names in found]
    words: Counter = Counter()
    for (text, names), fits in zip(found, own):
        size = text.count(" ") + 1
        if fits and size >= RUNNING_WORDS:
            words[names[:-1]] += size
    if not words:
        return named
    element = words.most_common(1)[0][0]
    return np.array([fits and names[:len(element)] == element for (_, names), fits in zip(found, own)])


class BlockLabeller:
    """A bidirectional LSTM over a page's blocks, with one probability of being main text per block."""

    def __init__(self, inputs: int = PATH_SIZE + WORD_SIZE + 2, hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for side in ("forward", "backward"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.2, (inputs, 4 * hidden)).astype(np.float32)
            self.weights[f"{side}_own"] = rng.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.2, (2 * hidden + inputs, 1)).astype(np.float32)

    def _run(self, side: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States for ``x`` (steps, pages, inputs); steps past a page's end leave its state at zero."""
        n, h = self.hidden, np.zeros((x.shape[1], self.hidden), dtype=np.float32)
        c, states, kept = h, np.zeros((*x.shape[:2], n), dtype=np.float32), []
        drive = x @ self.weights[f"{side}_in"]
        for t in range(len(x)):
            z = drive[t] + h @ self.weights[f"{side}_own"]
            gates, new = 1 / (1 + np.exp(-z[:, : 3 * n])), np.tanh(z[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n: 2 * n], gates[:, 2 * n:]
            before, was = c, h
            c = (f * before + i * new) * real[t]
            h = o * np.tanh(c)
            states[t] = h
            kept.append((i, f, o, new, before, c, was))
        return states, kept

    def _chances(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_ahead = self._run("forward", x, real)
        back, kept_back = self._run("backward", x[::-1], real[::-1])
        seen = np.concatenate([ahead, back[::-1], x], axis=2)
        return 1 / (1 + np.exp(-(seen @ self.weights["out"]))), seen, kept_ahead, kept_back

    def _slopes(self, side: str, x: np.ndarray, real: np.ndarray, kept: list, pull: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction, walking back through its steps."""
        n, own = self.hidden, self.weights[f"{side}_own"]
        into, across = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(own)
        dh = dc = np.zeros((x.shape[1], n), dtype=np.float32)
        for t in reversed(range(len(x))):
            i, f, o, new, before, c, was = kept[t]
            dh, bent = dh + pull[t], np.tanh(c)
            dc = (dc + dh * o * (1 - bent**2)) * real[t]
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            into += x[t].T @ dz
            across += was.T @ dz
            dh, dc = dz @ own.T, dc * f
        return {f"{side}_in": into, f"{side}_own": across}

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> BlockLabeller:
        """Trains on whole pages with Adam; pages of similar length share a batch."""
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        batches = [order[k: k + BATCH_PAGES] for k in range(0, len(order), BATCH_PAGES)]
        rng = np.random.default_rng(5)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(PASSES):
            for b in rng.permutation(len(batches)):
                x, real = _padded([pages[k] for k in batches[b]])
                y, _ = _padded([labels[k][:, None].astype(np.float32) for k in batches[b]])
                chance, seen, ahead, back = self._chances(x, real)
                pull = (chance - y) * real / real.sum()
                wide = pull @ self.weights["out"].T
                n = self.hidden
                slopes = {"out": np.einsum("tpi,tpo->io", seen, pull)}
                slopes |= self._slopes("forward", x, real, ahead, wide[:, :, :n])
                slopes |= self._slopes("backward", x[::-1], real[::-1], back, wide[::-1, :, n: 2 * n])
                step += 1
                for k, g in slopes.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g**2
                    self.weights[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text; long pages are run with others of their length."""
        out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        for first in range(0, len(order), 128):
            part = order[first: first + 128]
            chance = self._chances(*_padded([pages[k] for k in part]))[0]
            for column, k in enumerate(part):
                out[k] = chance[: len(pages[k]), column, 0] > 0.5
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages stacked as (steps, pages, values), with 1 where a page has a block and 0 after its end."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), dtype=np.float32)
    real = np.zeros((*x.shape[:2], 1), dtype=np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], real[: len(page), k] = page, 1
    return x, real


def train_labeller(pages: list[str]) -> BlockLabeller:
    """A labeller taught by pages whose names, or running text, say what is main text.

    Each page is also shown with its furniture and main-text names exchanged
    for others of the same kind, so that the labeller knows layouts that the
    sample lacks.
    """
    rng = np.random.default_rng(11)
    furniture, main = sorted(FURNITURE), sorted(MAIN)

    def renamed(names: tuple[str, ...]) -> tuple[str, ...]:
        return tuple(swap.get(n, n) for n in names)

    found = [b for b in map(blocks, pages) if b]
    pages_with = Counter(text for b in found for text in {t for t, _ in b})
    labels = [main_blocks(b, pages_with) for b in found]
    shown = [(features(b), y) for b, y in zip(found, labels)]
    for b, y in zip(found, labels):
        swap = {n: furniture[rng.integers(len(furniture))] for n in furniture} | {n: main[rng.integers(len(main))] for n in main}
        shown.append((features([(t, renamed(n)) for t, n in b]), y))
    labeller = BlockLabeller()
    return labeller.fit([x for x, _ in shown], [y for _, y in shown]) if shown else labeller


def extract_text(pages: DataFrame, max_training_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    The labeller learns from at most ``max_training_pages`` pages, those with
    the smallest id hashes, then labels every block of every page. The text
    is the main blocks in page order, joined by a space; pages without any,
    null and empty ones have an empty text. Repeated rows return repeated rows.
    """
    order = [F.xxhash64("page_id"), F.col("page_id")]
    # Ids are drawn first, so that only the drawn pages leave their tasks.
    drawn = pages.where("html is not null and page_id is not null").select("page_id").distinct().orderBy(*order).limit(max_training_pages)
    sample = pages.select("page_id", "html").join(F.broadcast(drawn), "page_id").groupBy("page_id").agg(F.max("html").alias("html"))
    labeller = train_labeller([r.html for r in sample.orderBy(*order).collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(h or "") for h in batch.column(2).to_pylist()]
            chosen = labeller.label([features(b) for b in found])
            texts = [" ".join(t for (t, _), yes in zip(b, c) if yes) for b, c in zip(found, chosen)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
