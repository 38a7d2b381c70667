"""Main text of web pages by a recurrent block labeller.

A page is cut into leaf blocks: runs of text between block-level tags. Each block
comes with a hashed vector of its tag path (tags, classes, ids, roles) and one of
its words. A bidirectional LSTM reads the whole sequence of blocks and labels each
as article or not, so a block is judged by everything around it. It learns from
page layouts that are composed here, with their labels, around stored text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.recurrent import Adam, Bidirectional, Parameters, sigmoid
from cohortlens.sources.tables import read_table

#: Pages whose words fill the training layouts, and layouts composed of them.
TRAIN_PAGES, LAYOUTS = 400, 1500
PATH_SIZE, WORD_SIZE, HIDDEN = 192, 32, 12
EPOCHS, BATCH, RATE = 12, 50, 0.01
#: Padded blocks that one call of the network reads.
CALL_BLOCKS = 20_000

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page. Those of ``RAW`` hold no markup and run on to the end of a
#: page that does not close them; of the others, only the tag itself is left out then.
RAW = frozenset("script style textarea iframe".split())
HIDDEN_TAGS = RAW | frozenset("noscript template svg select button object".split())
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in HIDDEN_TAGS}
#: What may stand in a head; any other tag ends it.
HEAD_TAGS = HIDDEN_TAGS - {"svg", "select", "textarea", "button", "iframe", "object"} | frozenset(
    "html head title meta link base basefont bgsound".split())
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)"
                     r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
                     re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[A-Za-z][a-z]*")
_BLANKS = re.compile(r"\s+")
#: A paragraph, list item or cell ends where the next one starts.
CLOSED_BY = {"p": None, "li": "li", "td": "td th tr", "th": "td th tr", "tr": "tr", "dt": "dt dd", "dd": "dt dd", "option": "option"}


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Tag path and text of every block with text, in page order."""
    found, stack, text = [], [], []
    unclosed, in_head, in_title = set(), False, False

    def close_block() -> None:
        whole = _BLANKS.sub(" ", html.unescape("".join(text))).strip()
        if whole:
            found.append((tuple(part for _, parts in stack for part in parts), whole))
        text.clear()

    at = 0
    while match := _MARKUP.search(page, at):
        before = page[at:match.start()]
        in_head = in_head and (in_title or not before.strip())
        if not in_head:
            text.append(before)
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if in_head:
            in_title = tag == "title" and not match["close"]
            in_head = tag in HEAD_TAGS and not (match["close"] and tag in ("head", "html"))
        if tag in HIDDEN_TAGS and not match["close"]:
            if tag == "svg" and match["rest"].endswith("/"):
                continue
            end = None if tag in unclosed else _ENDS[tag].search(page, at)
            if end:
                at = end.end()
            elif tag in RAW:
                at = len(page)
            else:
                unclosed.add(tag)
            continue
        if tag == "head" and not match["close"]:
            in_head = True
        if in_head or tag in HIDDEN_TAGS or tag == "head":
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        close_block()
        if match["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and stack[-1][0] in CLOSED_BY:
            closers = CLOSED_BY[stack[-1][0]]
            if closers is None or tag in closers.split():
                stack.pop()
        if tag not in VOID and not match["rest"].endswith("/"):
            names = " ".join("".join(n) for n in _NAMED.findall(match["rest"]))
            stack.append((tag, [tag, *(f".{p.lower()}" for p in _PARTS.findall(names))]))
    if not (in_head and in_title):
        text.append(page[at:])
    close_block()
    return found


def _hashed(tokens: tuple[str, ...] | list[str], size: int) -> np.ndarray:
    out = np.zeros(size, np.float32)
    for token in tokens:
        h = zlib.crc32(token.encode())
        out[h % size] += 1 if h >> 31 else -1
    return out


class BlockVectors:
    """Input vectors of blocks; each tag path is hashed once."""

    def __init__(self) -> None:
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def __call__(self, blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
        out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 1), np.float32)
        for row, (path, text) in zip(out, blocks):
            if path not in self.paths:
                if len(self.paths) > 100_000:
                    self.paths.clear()
                self.paths[path] = _hashed(path, PATH_SIZE)
            tokens = text.lower().split()
            row[:PATH_SIZE] = self.paths[path]
            row[PATH_SIZE:-1] = _hashed(tokens, WORD_SIZE) / np.sqrt(len(tokens))
            row[-1] = np.log1p(len(tokens)) / 5
        return out


@dataclass
class BlockLabeller:
    network: Bidirectional
    head: Parameters

    def article_chance(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance of every block of every page to belong to the article."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # Pages of like length go together, the longest first.
            longest = len(pages[order[-1]])
            own = [order.pop() for _ in range(min(len(order), max(1, CALL_BLOCKS // longest)))]
            x, mask = padded([pages[i] for i in own])
            chance = sigmoid(self.network.forward(x, mask)[0] @ self.head["out"] + self.head["bias"][0])
            for i, c in zip(own, chance):
                out[i] = c[:len(pages[i])]
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, p in enumerate(pages):
        x[i, :len(p)], mask[i, :len(p)] = p, 1
    return x, mask


#: Places beside the article in a composed layout: opening tag, and the tag of each of its blocks.
FURNITURE = (
    ("<nav>", "li"), ('<ul class="menu">', "li"), ('<div class="nav navbar">', "li"), ('<div role="navigation">', "li"),
    ("<header>", "div"), ('<div class="site-header">', "p"), ('<div id="header" class="masthead">', "div"), ('<div class="breadcrumb">', "li"),
    ("<footer>", "p"), ("<footer>", ""), ('<div class="site-footer">', "p"), ('<div id="footer" class="copyright">', "div"),
    ("<aside>", "p"), ('<div class="sidebar">', "p"), ('<div class="widget related">', "li"), ('<div class="recommended popular">', "li"),
    ('<div class="ad">', ""), ('<div class="ad">', "p"), ('<div class="advert sponsored promo">', "p"), ('<div class="ads banner">', "div"),
    ('<div class="cookie-notice">', "p"), ('<div class="notice consent">', "p"), ('<div class="popup modal alert">', "p"), ('<div role="alert">', ""),
    ('<section class="comments">', "p"), ('<div id="comments" class="comment">', "p"), ('<ol class="comment-list">', "li"), ('<div class="replies discussion">', "div"),
    ("<form>", "div"), ('<form class="newsletter subscribe">', "p"), ('<form class="search login">', "div"), ('<div class="share social">', "li"),
)
ARTICLES = ("<article>", "<article>", "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="article" class="post entry">',
            '<div role="main">', '<section class="story text">', "")
ARTICLE_BLOCKS = ("p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td", "div")


def compose_layout(words: list[str], rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A page made up of stored words, and whether each of its blocks is article."""
    labels: list[bool] = []

    def block(tag: str, article: bool, longest: int) -> str:
        start, size = rng.integers(len(words)), int(np.exp(rng.uniform(0, np.log(longest))))
        text = html.escape(" ".join(words[start:start + size]))
        labels.append(article)
        return f"<{tag}>{text}</{tag}>" if tag else text

    def closing(opened: str) -> str:
        return "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", opened)))

    def furniture() -> str:
        opened, tag = FURNITURE[rng.integers(len(FURNITURE))]
        inner = "".join(block(tag, False, 60) for _ in range(rng.integers(1, 7) if tag else 1))
        return opened + inner + closing(opened)

    before = "".join(furniture() for _ in range(rng.integers(0, 5)))
    opened = ARTICLES[rng.integers(len(ARTICLES))]
    body = block("h1", True, 20) if rng.random() < 0.8 else ""
    for _ in range(rng.integers(0 if body else 1, 16)):
        if rng.random() < 0.06:
            body += furniture()
        body += block(ARTICLE_BLOCKS[rng.integers(len(ARTICLE_BLOCKS))], True, 300)
    after = "".join(furniture() for _ in range(rng.integers(0, 5)))
    return f"<html><body>{before}{opened}{body}{closing(opened)}{after}</body></html>", labels


def fit(words: list[str], seed: int = 11) -> BlockLabeller:
    """Train on layouts composed of ``words``."""
    rng = np.random.default_rng(seed)
    vectors, pages, labels = BlockVectors(), [], []
    while len(pages) < LAYOUTS:
        page, own = compose_layout(words, rng)
        blocks = leaf_blocks(page)
        if len(blocks) == len(own):  # not where a word vanished, such as a lone blank
            pages.append(vectors(blocks))
            labels.append(np.array(own, np.float32))
    network = Bidirectional("lstm", pages[0].shape[1], HIDDEN, rng)
    head = {"out": (rng.normal(size=2 * HIDDEN) / HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}
    adam = Adam(RATE)
    for _ in range(EPOCHS):
        order = rng.permutation(len(pages))
        for i in range(0, len(order), BATCH):
            x, mask = padded([pages[j] for j in order[i:i + BATCH]])
            y, _ = padded([labels[j][:, None] for j in order[i:i + BATCH]])
            out, kept = network.forward(x, mask, keep=True)
            d = (sigmoid(out @ head["out"] + head["bias"][0]) - y[:, :, 0]) * mask / mask.sum()
            grads = {"out": np.einsum("bth,bt->h", out, d), "bias": np.array([d.sum()])}
            adam.update(list(zip([*network.ways, head],
                                 [*network.backward(x, mask, kept, d[:, :, None] * head["out"]), grads])))
    return BlockLabeller(network, head)


def train(pages: DataFrame, rows: int = TRAIN_PAGES) -> BlockLabeller:
    """Fit on layouts filled with the words of at most ``rows`` pages of ``page_id, html``."""
    ids = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    sample = pages.join(ids, "page_id", "left_semi").select("page_id", "html").toPandas().sort_values(["page_id", "html"])
    words = [w for page in sample["html"].dropna() for _, text in leaf_blocks(page) for w in text.split()]
    return fit(words or ["text"])


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add ``text`` to every row of ``page_id, url, html``, instead of ``html``.

    White space inside a block becomes one space, blocks are joined by a line
    feed. Null or empty pages and pages without article text give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = BlockVectors()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                pages = [leaf_blocks(h) if h else [] for h in part.column("html").to_pylist()]
                chances = shared.value.article_chance([vectors(p) for p in pages])
                texts = ["\n".join(t for (_, t), c in zip(p, own) if c >= 0.5) for p, own in zip(pages, chances)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page, and its length in characters."""
    pages = read_table(spark, root, "pages")
    return extract_text(pages, train(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
