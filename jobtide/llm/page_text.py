"""Extract the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is a vector of
its tag path (names, classes and ids of the elements around it) and of its
hashed words. A bidirectional LSTM in numpy reads the whole sequence and
labels every block as main text or not, so the blocks before and after count.

The labeller is trained on a bounded sample of pages. Its labels come from
elements whose names say what they hold; containers that the sample lacks are
added to it by moving blocks into them, so that the labeller knows them too.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.word_hashes import hash_words

SAMPLE_PAGES = 300
SAMPLE_CHARS, SAMPLE_BLOCKS = 200_000, 400  # of each page in the sample
PATH_SIZE, WORD_SIZE, HIDDEN = 256, 16, 24

# Elements that hold no text for readers, besides head, script and style. Those that can't stand in themselves end where the next one begins.
NESTED = set("template svg canvas object".split())
SILENT = NESTED | set("noscript iframe select textarea button".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay within a line of text.
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br input".split()
)
# Elements that end an open element of the same name.
SINGLE = set("p li dt dd tr td th option".split())
# Names, classes and ids of containers beside the main text, and of those that hold it.
ELEMENTS_BESIDE = "nav header footer aside form dialog menu".split()
BESIDE = ELEMENTS_BESIDE + (
    "ad ads advert advertisement banner sponsored promo sidebar side-bar widget "
    "cookie cookies consent notice alert popup modal newsletter subscribe signup login search breadcrumb breadcrumbs pagination "
    "related recommended share social comment comments reply replies discussion disqus navbar topbar masthead copyright toolbar tags"
).split()
MAIN = "article main content post entry story body-text article-body post-content entry-content".split()
ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
COMMENT = r"<!--.*?(?:-->|\Z)"
# Only scripts and styles without an end tag run to the end of the page.
CODE = rf"<(?:script\b{ATTRIBUTES}>.*?(?:</script\s*>|\Z)|style\b{ATTRIBUTES}>.*?(?:</style\s*>|\Z))"
# What can stand in a head. A head without an end tag ends before anything else, also before text.
IN_HEAD = (
    rf"{COMMENT}|{CODE}|"
    + "|".join(rf"<{name}\b{ATTRIBUTES}>(?:[^<]++|<(?!/?{name}\b))*+</{name}\s*>" for name in ("title", "noscript", "template"))
    + rf"|</?(?:meta|link|base|basefont|bgsound)\b{ATTRIBUTES}>|<![^>]*>"
)
HEAD = rf"<head\b{ATTRIBUTES}>(?:(?:[^<]++|{IN_HEAD})*+</head\s*>|(?:\s++|{IN_HEAD})*+)"
TAG = re.compile(rf"{COMMENT}|{CODE}|{HEAD}|<(/?)([a-zA-Z][\w:-]*)({ATTRIBUTES})>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _silent(tags: list[re.Match], names: list[str]) -> dict[int, int]:
    """Start and end of the silent elements that have an end tag; without one, an element hides nothing."""
    begun: dict[str, list[int]] = {name: [] for name in SILENT}
    ends = {}
    for m, name in zip(tags, names, strict=True):
        if name not in SILENT:
            continue
        if m[1]:
            if begun[name]:
                ends[begun[name].pop()] = m.end()
        elif name != "svg" or not m[3].endswith("/"):
            if name not in NESTED:
                begun[name].clear()
            begun[name].append(m.start())
    return ends


def blocks(page: str) -> Iterator[tuple[frozenset[str], str]]:
    """The text blocks of a page in order: names of the elements around each, and its text.

    Character references are decoded and white space inside a block becomes one space.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    open_names: dict[str, int] = {}
    path: frozenset[str] | None = frozenset()
    text: list[str] = []
    around: frozenset[str] = frozenset()
    at = 0

    def enter(tag: str, names: tuple[str, ...]) -> None:
        stack.append((tag, names))
        for n in names:
            open_names[n] = open_names.get(n, 0) + 1

    def leave(tag: str) -> None:
        while stack:
            last, names = stack.pop()
            for n in names:
                open_names[n] -= 1
                if not open_names[n]:
                    del open_names[n]
            if last == tag:
                return

    tags = list(TAG.finditer(page))
    tag_names = [(m[2] or "").lower() for m in tags]
    silent = {} if SILENT.isdisjoint(tag_names) else _silent(tags, tag_names)
    for m, tag in zip([*tags, None], [*tag_names, ""], strict=True):
        if m and m.start() < at:
            continue
        if chunk := page[at : m.start() if m else len(page)]:
            if not text:
                path = frozenset(open_names) if path is None else path
                around = path
            text.append(chunk)
        if m is None:
            break
        at = silent.get(m.start(), m.end())
        if at > m.end():
            tag = ""
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if text and (joined := " ".join(html.unescape("".join(text)).split())):
            yield around, joined
        text = []
        if not tag:
            continue
        path = None
        if m[1]:
            if open_names.get(tag):
                leave(tag)
            continue
        if tag in SINGLE and stack and stack[-1][0] == tag:
            leave(tag)
        if tag not in VOID and not m[3].endswith("/"):
            found = " ".join("".join(x) for x in NAMES.findall(m[3])).lower().split() if m[3] else []
            enter(tag, tuple({tag, *found, *(part for n in found for part in re.split("[-_]+", n) if part)}))
    if text and (joined := " ".join(html.unescape("".join(text)).split())):
        yield around, joined


def is_main(path: frozenset[str]) -> bool | None:
    """What the names around a block say it is; None if they say nothing."""
    if path & set(BESIDE):
        return False
    return True if path & set(MAIN) else None


WORD_CODES = np.random.default_rng(7).standard_normal((4096, WORD_SIZE)).astype(np.float32)
# Names with a meaning have a feature each; all others share the rest, so that no unknown name looks like a known one.
KNOWN = {name: i for i, name in enumerate(dict.fromkeys([*BESIDE, *MAIN, *sorted(SINGLE), *"html body div section span ul ol dl table blockquote pre figure figcaption h1 h2 h3 h4 h5 h6".split()]))}


def path_features(path: frozenset[str]) -> np.ndarray:
    """Which names stand around a block."""
    out = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        out[KNOWN[name] if name in KNOWN else len(KNOWN) + zlib.crc32(name.encode()) % (PATH_SIZE - len(KNOWN))] = 1
    return out


def vectors(paths: list[frozenset[str]], texts: list[str]) -> np.ndarray:
    """One vector per block: the names around it, the mean of its words' codes, and its length."""
    known = {p: path_features(p) for p in set(paths)}
    words, counts, _, _ = hash_words(pa.array(texts, pa.string()))
    ends = np.cumsum(counts)
    means = np.zeros((len(texts), WORD_SIZE), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        codes = (words % np.uint64(4096)).astype(np.int64)
        means[full] = np.add.reduceat(WORD_CODES[codes], (ends - counts)[full], axis=0) / counts[full, None]
    return np.hstack([np.array([known[p] for p in paths], np.float32).reshape(-1, PATH_SIZE), means, np.log1p(counts)[:, None].astype(np.float32) / 4])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 1
        init = lambda a, b: (r.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.p = {f"{k}{d}": v for d in "fb" for k, v in (("W", init(size, 4 * HIDDEN)), ("U", init(HIDDEN, 4 * HIDDEN)), ("c", np.zeros(4 * HIDDEN, np.float32)))}
        self.p |= {"V": init(2 * HIDDEN, 1), "o": np.zeros(1, np.float32)}

    def _pass(self, x: np.ndarray, mask: np.ndarray, d: str, keep: bool):
        """Hidden states of one direction over (step, page, feature); the backward one reads from the end."""
        steps, pages, _ = x.shape
        h = c = np.zeros((pages, HIDDEN), np.float32)
        drive = x @ self.p["W" + d] + self.p["c" + d]
        out, saved = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            z = drive[t] + h @ self.p["U" + d]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            new = f * c + i * g
            live = mask[t][:, None]
            if keep:
                saved.append((t, i, f, o, g, c, new, h))
            c = np.where(live, new, c)
            h = np.where(live, o * np.tanh(new), h)
            out[t] = h
        return out, saved

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        h = np.concatenate([self._pass(x, mask, d, False)[0] for d in "fb"], axis=2)
        return _sigmoid(h @ self.p["V"] + self.p["o"])[:, :, 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted cross entropy, by back-propagation through time."""
        both = {d: self._pass(x, mask, d, True) for d in "fb"}
        h = np.concatenate([both[d][0] for d in "fb"], axis=2)
        error = ((_sigmoid(h @ self.p["V"] + self.p["o"])[:, :, 0] - y) * weight / max(weight.sum(), 1))[:, :, None].astype(np.float32)
        grad = {"V": np.einsum("tbh,tbo->ho", h, error), "o": error.sum(axis=(0, 1))}
        dh_all = error @ self.p["V"].T
        for side, d in enumerate("fb"):
            dh_next = dc_next = np.zeros((x.shape[1], HIDDEN), np.float32)
            dz_all = np.zeros((x.shape[0], x.shape[1], 4 * HIDDEN), np.float32)
            du = np.zeros_like(self.p["U" + d])
            for t, i, f, o, g, c, new, before in reversed(both[d][1]):
                live = mask[t][:, None]
                dh = dh_all[t][:, side * HIDDEN : (side + 1) * HIDDEN] + dh_next
                th = np.tanh(new)
                dc = dc_next + dh * o * (1 - th * th)
                dz = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * th * o * (1 - o), dc * i * (1 - g * g)]) * live
                dz_all[t] = dz
                du += before.T @ dz
                dh_next = np.where(live, dz @ self.p["U" + d].T, dh)
                dc_next = np.where(live, dc * f, dc_next)
            grad |= {"U" + d: du, "W" + d: np.einsum("tbf,tbz->fz", x, dz_all, optimize=True), "c" + d: dz_all.sum(axis=(0, 1))}
        return grad

    def label(self, pages: list[tuple[list[frozenset[str]], list[str]]]) -> list[np.ndarray]:
        """For every page, given as its blocks' paths and texts: which blocks are main text."""
        out: list[np.ndarray] = [np.zeros(len(p), bool) for p, _ in pages]
        order = sorted((i for i in range(len(pages)) if len(out[i])), key=lambda i: len(out[i]))
        at = 0
        while at < len(order):
            # Pages of similar length go together; a batch is bounded by its padded size.
            end = at + 1
            while end < len(order) and end - at < 256 and (end - at + 1) * len(out[order[end]]) <= 20_000:
                end += 1
            x, mask = _padded([vectors(*pages[i]) for i in order[at:end]])
            found = self.scores(x, mask) > 0.5
            for k, i in enumerate(order[at:end]):
                out[i] = found[: len(out[i]), k]
            at = end
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
    for k, p in enumerate(pages):
        x[: len(p), k] = p
    return x, np.arange(sizes.max())[:, None] < sizes


def _varied(paths: list, texts: list[str], spare: list[str], r: np.random.Generator) -> tuple[list, list[str], list]:
    """A page with its main container renamed, some blocks of other pages added in containers beside and inside the
    main text, and what each block is. Names without a meaning stand in for those that no list can hold."""
    said = [is_main(p) for p in paths]
    unknown = lambda n: {f"x{i}" for i in r.integers(0, 1_000_000, n)}
    main = next((p for p, s in zip(paths, said, strict=True) if s), frozenset({"html", "body", "p"}))
    if r.random() < 0.8:
        names = {str(r.choice(["div", "section", "main", "article"])), str(r.choice(MAIN))} if r.random() < 0.5 else {str(r.choice(["div", "section"])), *unknown(r.integers(0, 4))}
        rename = lambda p: frozenset({*(p - set(MAIN)), *names})
        paths, main = [rename(p) if s else p for p, s in zip(paths, said, strict=True)], rename(main)
    for _ in range(r.integers(0, 9)):
        # Half of the containers stand inside the main one.
        inside = [i + 1 for i, s in enumerate(said) if s] if r.random() < 0.5 else []
        at = (inside[-1] if r.random() < 0.3 else int(r.choice(inside))) if inside else int(r.integers(0, len(paths) + 1))
        own = {str(r.choice(k)) for k in (["div", "section", "ul", "ol", "span"], ["p", "li", "div", "h3"], ELEMENTS_BESIDE if r.random() < 0.25 else BESIDE)} | unknown(r.integers(0, 3))
        path = frozenset(own | (main if inside else {"html", "body"}))
        extra = [spare[i] for i in r.integers(0, len(spare), r.integers(1, 5))]
        paths, texts = [*paths[:at], *[path] * len(extra), *paths[at:]], [*texts[:at], *extra, *texts[at:]]
        said = [*said[:at], *[False] * len(extra), *said[at:]]
    around = unknown(r.integers(0, 3))
    return [p | around for p in paths], texts, said


def train(pages: list[str], steps: int = 300, batch: int = 32, seed: int = 1) -> BlockLabeller:
    """Fit a labeller to the first ``SAMPLE_BLOCKS`` blocks of each page; blocks whose path says nothing don't count."""
    r = np.random.default_rng(seed)
    read = [tuple(map(list, zip(*found, strict=True))) for p in pages if (found := list(islice(blocks(p), SAMPLE_BLOCKS)))]
    model = BlockLabeller(seed)
    # A page of each kind of container keeps the labeller defined where the sample has none.
    read.append(([frozenset({"html", "body", "article", "p"})] * 3, ["a text of some words"] * 3))
    spare = [t for _, texts in read for t in texts][:5000]
    moment, square = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = [_varied(*read[i], spare, r) for i in r.integers(0, len(read), batch)]
        cut = []
        for page in chosen:
            a = int(r.integers(0, max(len(page[0]) - 40, 0) + 1))
            cut.append([column[a : a + 40] for column in page])
        x, mask = _padded([vectors(paths, texts) for paths, texts, _ in cut])
        y, weight = np.zeros(mask.shape, np.float32), np.zeros(mask.shape, np.float32)
        for k, (_, _, said) in enumerate(cut):
            y[: len(said), k] = [s is True for s in said]
            weight[: len(said), k] = [s is not None for s in said]
        for k, g in model.gradients(x, mask, y, weight).items():
            moment[k] = 0.9 * moment[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            model.p[k] -= 0.03 * (1 - (step - 1) / steps) * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return model


def extract_text(spark: SparkSession, pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, text, n_chars).

    The labeller is trained on ``sample_pages`` pages, those with the least
    hash of their id, and at most ``SAMPLE_CHARS`` characters of each. It then
    reads every page whole. A null or empty page has an empty text.
    """
    content = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    # Only ids are ordered, so that no more than the sample itself reaches the driver.
    filled = pages.where("html <> ''").select(F.xxhash64("page_id").alias("code"), F.substring("html", 1, SAMPLE_CHARS).alias("html"))
    codes = [r["code"] for r in filled.select("code").distinct().orderBy("code").limit(sample_pages).collect()]
    sample = filled.where(F.col("code").isin(codes)).groupBy("code").agg(F.min("html").alias("html")).orderBy("code").collect()
    model = spark.sparkContext.broadcast(train([r["html"] for r in sample]))

    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                read = []
                for page in part.column(2):
                    found = list(blocks(page.as_py()))
                    read.append(([p for p, _ in found], [t for _, t in found]))
                texts = [" ".join(t for t, keep in zip(b[1], kept, strict=True) if keep) for b, kept in zip(read, model.value.label(read), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", F.col("url").cast("string").alias("url"), content).mapInArrow(
        run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long"
    )
