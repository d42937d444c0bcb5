"""Find credentials in text: fixed patterns plus a small convolutional network.

The patterns catch secrets of a known form. The network reads every other long token with
the characters around it and adds those that look like the secrets the patterns found. It
is trained on such findings, with the keyword before them hidden half of the time, so that
it has to learn what a secret looks like and not only what precedes it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import map_batches, shared, slices
from tablecraft.session import stored

KINDS = ("assign", "access", "hex", "learned")
# Keyword letters match in either case, but only as ASCII.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{8,}")  # as short as the values that ASSIGN finds
KEYWORD_PARTS = ("passw", "secret", "token", "apikey", "api_key")

# The network sees this many characters before a candidate and of it and what follows.
BEFORE, INSIDE = 24, 56
# A candidate has at least this many characters. Those longer than ``INSIDE`` are read in
# windows that begin this far apart, so that one begins close to a key inside a long token.
SHORTEST = 8
# Characters whose filter responses are held at once.
CHARS_AT_ONCE = 50_000
# Training reads the findings of about this many documents, and at most this many windows.
TRAINING_DOCS = 20_000
TRAINING_WINDOWS = 6_000
MIN_RECALL = 0.95
MIN_FINDINGS = 20

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-.:\"' \n"
CODES = np.full(0x10000, len(ALPHABET) + 1, np.int64)
CODES[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_fixed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every finding of the fixed patterns, in order."""
    found = []
    lower = text.lower()
    if any(part in lower for part in KEYWORD_PARTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def window(text: str, start: int, end: int, hide: bool = False) -> np.ndarray:
    """Character codes around a candidate; what precedes it is blank when hidden."""
    codes = np.zeros(BEFORE + INSIDE, np.int64)
    if not hide:
        lead = text[max(0, start - BEFORE):start]
        codes[BEFORE - len(lead):BEFORE] = encode(lead)
    tail = text[start:min(end + 4, start + INSIDE)]
    codes[BEFORE:BEFORE + len(tail)] = encode(tail)
    return codes


def window_starts(start: int, end: int) -> range:
    """Where the windows begin that together show a whole candidate."""
    return range(start, end - SHORTEST + 1 if end - start > INSIDE else start + 1, SHORTEST)


def windows(text: str, start: int, end: int, hide: bool) -> list[bytes]:
    """All windows of a candidate; only the first shows what precedes it."""
    return [window(text, at, end, hide or at > start).astype(np.uint8).tobytes() for at in window_starts(start, end)]


def encode(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return CODES[np.minimum(points, len(CODES) - 1)]


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, the maximum over positions, and a logistic output.

    Positions that reach into the blank part of a window do not count.
    """

    embedding: np.ndarray  # (characters, e)
    filters: np.ndarray  # (width * e, f)
    bias: np.ndarray
    output: np.ndarray  # (f,)
    shift: float
    scale: float = 1.0  # calibration of the raw score
    offset: float = 0.0
    threshold: float = np.inf
    width: int = 5

    @classmethod
    def fresh(cls, rng: np.random.Generator, size: int = 8, filters: int = 24, width: int = 5) -> CharacterNetwork:
        return cls(rng.normal(0, 0.5, (len(ALPHABET) + 2, size)), rng.normal(0, (width * size) ** -0.5, (width * size, filters)),
                   np.zeros(filters), rng.normal(0, 0.2, filters), 0.0)

    def _forward(self, codes: np.ndarray):
        letters = self.embedding[codes]
        n, length, size = letters.shape
        places = np.lib.stride_tricks.sliding_window_view(letters, self.width, axis=1)
        places = places.transpose(0, 1, 3, 2).reshape(n, length - self.width + 1, self.width * size)
        responses = places @ self.filters + self.bias
        blank = np.lib.stride_tricks.sliding_window_view(codes == 0, self.width, axis=1).any(axis=2)
        responses[blank] = -np.inf
        peak = responses.argmax(axis=1)
        top = np.take_along_axis(responses, peak[:, None, :], 1)[:, 0]
        hidden = np.maximum(top, 0)
        return places, peak, hidden, hidden @ self.output + self.shift

    def raw_scores(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[i:i + 256])[-1] for i in range(0, len(codes), 256)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return self._calibrated(self.raw_scores(codes))

    def _calibrated(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * raw + self.offset, -30, 30)))

    def span_probability(self, codes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """``probability`` of windows given as ranges of one long text.

        Neighbouring windows share most of their characters, so each is filtered once.
        """
        filters = self.filters.reshape(self.width, self.embedding.shape[1], -1)
        tables = [(self.embedding @ f).astype(np.float32) for f in filters]
        order = np.argsort(first, kind="stable")
        first, end, raw = first[order], end[order], np.zeros(len(first))
        edges = np.searchsorted(first, np.arange(0, len(codes) + CHARS_AT_ONCE, CHARS_AT_ONCE))
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            base = first[a]
            part = codes[base:end[a:b].max()]
            count = len(part) - self.width + 1
            # One row more, as a range may end behind the last position.
            responses = np.zeros((count + 1, len(self.bias)), np.float32)
            for i, table in enumerate(tables):
                responses[:-1] += table[part[i:i + count]]
            ranges = np.stack([first[a:b] - base, end[a:b] - base - self.width + 1], 1).ravel()
            top = np.maximum.reduceat(responses, ranges, axis=0)[::2] + self.bias
            raw[order[a:b]] = np.maximum(top, 0) @ self.output + self.shift
        return self._calibrated(raw)

    def step(self, codes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the logistic loss."""
        places, peak, hidden, raw = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
        at_peak = np.where(hidden > 0, error[:, None] * self.output, 0)
        self.output -= rate * hidden.T @ error
        self.shift -= rate * error.sum()
        best = np.take_along_axis(places, peak[:, :, None], 1)  # (n, filters, width * size)
        letters = at_peak[:, :, None] * self.filters.T[None]
        self.filters -= rate * np.einsum("nf,nfw->wf", at_peak, best)
        self.bias -= rate * at_peak.sum(0)
        where = peak[:, :, None] + np.arange(self.width)
        seen = codes[np.arange(len(codes))[:, None, None], where]
        np.add.at(self.embedding, seen, -rate * letters.reshape(*seen.shape, -1))


def train(codes: np.ndarray, labels: np.ndarray, min_recall: float = MIN_RECALL, seed: int = 7) -> CharacterNetwork:
    """Fit the network on labelled windows, calibrate it and choose its threshold.

    A quarter of the windows is kept from training. On these the raw scores are calibrated
    to probabilities, and the threshold is the largest one that still finds ``min_recall`` of
    the findings. With few findings of either label the threshold stays infinite, and the
    network adds nothing.
    """
    rng = np.random.default_rng(seed)
    network = CharacterNetwork.fresh(rng)
    if min((labels == 1).sum(), (labels == 0).sum()) < MIN_FINDINGS:
        return network
    order = rng.permutation(len(labels))
    kept, used = order[::4], np.setdiff1d(order, order[::4])
    groups = [used[labels[used] == k] for k in (0, 1)]
    for turn in range(600):
        batch = np.concatenate([rng.choice(g, 32) for g in groups])
        network.step(codes[batch], labels[batch], 0.5 if turn < 400 else 0.1)
    raw, truth = network.raw_scores(codes[kept]), labels[kept]
    for _ in range(300):  # logistic calibration of scale and offset
        error = 1 / (1 + np.exp(-np.clip(network.scale * raw + network.offset, -30, 30))) - truth
        network.scale -= 0.1 * (error * raw).mean() / max(1, (raw ** 2).mean())
        network.offset -= 0.1 * error.mean()
    found = np.sort(network.probability(codes[kept][truth == 1]))
    if len(found):
        network.threshold = found[int((1 - min_recall) * len(found))]
    return network


def _labelled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different windows of findings and, where the second column says so, of other candidates.

    ``draw`` is a hash of the window. Those with the smallest are used in the end, so of each
    label only so many leave a slice.
    """
    for batch in slices(batches):
        found: tuple[set[bytes], set[bytes]] = set(), set()
        for text, others in zip(*(c.to_pylist() for c in batch.columns)):
            fixed = find_fixed(text or "")
            for number, (start, kind, end) in enumerate(fixed):
                if kind == 0:  # the value alone, not the keyword
                    start = end - len(ASSIGN.match(text, start)[2])
                found[1].update(windows(text, start, end, hide=number % 2 == 0))
            for number, (start, end) in enumerate(_others(text, fixed) if others and text else ()):
                found[0].update(windows(text, start, end, hide=number % 2 == 0))
        rows = [(*row, label) for label in (0, 1) for row in nsmallest(
            TRAINING_WINDOWS // 2, ((xxhash.xxh3_64_intdigest(codes) >> 1, codes) for codes in found[label]))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.int32()))],
            names=["draw", "codes", "label"])


def _others(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Candidates that no fixed finding overlaps."""
    found = [m.span() for m in CANDIDATE.finditer(text)]
    if not fixed:
        return found
    starts = [start for start, _, _ in fixed]
    reach = list(accumulate((end for _, _, end in fixed), max))
    before = ((a, b, bisect_left(starts, b)) for a, b in found)
    return [(a, b) for a, b, n in before if not n or reach[n - 1] <= a]


def learn_network(docs: DataFrame, text_col: str = "text") -> CharacterNetwork:
    """Train the network on findings of all documents and other candidates of some.

    Secrets can be rare, so all documents are searched for them; other candidates come from
    about ``TRAINING_DOCS`` documents. Of each label at most half of ``TRAINING_WINDOWS``
    different windows are used, so neither many copies nor many candidates crowd out the rest.
    """
    share = min(1.0, TRAINING_DOCS / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_000)) / 1e6 < share
    found = map_batches(docs.select(text_col, drawn.alias("others")), _labelled_windows,
                        "draw long, codes binary, label int")
    found = stored(found.distinct(), "secret_windows")
    rows = [r for label in (0, 1) for r in found.where(F.col("label") == label).orderBy("draw", "codes")
            .select("codes", "label").limit(TRAINING_WINDOWS // 2).collect()]
    codes = np.array([np.frombuffer(r[0], np.uint8) for r in rows], np.int64).reshape(-1, BEFORE + INSIDE)
    return train(codes, np.array([r[1] for r in rows], np.int64))


def find_secrets(texts: list[str], network: CharacterNetwork) -> list[list[tuple[int, int, int]]]:
    """(start, kind number, end) of the fixed and the learned findings of each text."""
    found = [find_fixed(t) for t in texts]
    if network.threshold < np.inf:
        others, spans, base = [], [], 0
        for i, text in enumerate(texts):
            for a, b in _others(text, found[i]):
                spans += [(len(others), base + (at if at > a else max(0, a - BEFORE)), base + min(b + 4, at + INSIDE, len(text)))
                          for at in window_starts(a, b)]
                others.append((i, a, b))
            base += len(text)
        if others:
            of, first, end = np.array(spans).T
            sure = network.span_probability(encode("".join(texts)), first, end) >= network.threshold
            for n in np.unique(of[sure]).tolist():
                i, a, b = others[n]
                found[i].append((a, 3, b))
    return [sorted(f) for f in found]


def scan_secrets(docs: DataFrame, network: CharacterNetwork, text_col: str = "text",
                 mark: str = "[secret]") -> DataFrame:
    """Add ``secrets`` and ``redacted`` to every row.

    ``secrets`` lists kind, start and end (characters, end exclusive) in order of start and
    kind. ``redacted`` is the text with ``mark`` in place of each stretch that findings
    cover; a null text has no findings and stays null. Input columns of those names are
    replaced.
    """
    learned = shared(docs.sparkSession, network)
    rest = [c for c in docs.columns if c not in ("secrets", "redacted")]
    at = rest.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(at).to_pylist()
            found = find_secrets([t or "" for t in texts], learned.value)
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in f] for f in found]
            clean = [redact(t, f, mark) if f else t for t, f in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, SPANS), pa.array(clean, pa.string())],
                                             names=[*batch.schema.names, "secrets", "redacted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    return map_batches(docs.select(*rest), scan,
                       f"{fields}, secrets array<struct<kind:string,start:bigint,end:bigint>>, redacted string")


def redact(text: str, found: list[tuple[int, int, int]], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
