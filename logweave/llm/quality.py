"""Quality rules with line labelling by a linear-chain conditional random field.

Every line of a text is labelled as content or boilerplate.  The field scores each line by simple features of
its characters and words, and each pair of neighbouring lines by their labels; the Viterbi algorithm finds the
best labelling.  A text is kept if enough of its words stand in content lines and plain rules on length and
repetition pass.

The field is trained by maximum likelihood.  Lines have no labels of their own, so those of a text labelled
good count as content and those of a text labelled bad as boilerplate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.batches import slices, texts
from logweave.session import read_table

#: Labelled texts used for training: those with the smallest hashed ids.
TRAINING_DOCUMENTS = 2_000
#: Share of words that must stand in content lines.
CONTENT_SHARE = 0.5
LEAST_WORDS = 10
#: Percentage of words that may stand in 5-word windows occurring more than once.
REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
CONTENT, BOILERPLATE = 0, 1

_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((BLANKS.encode(), b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)),
                                SYMBOLS.encode(), b"!?", b".,;:"), start=1):
    _KINDS[list(_bytes)] = _kind
_KINDS[0x80:] = 8
N_KINDS = 9
N_FEATURES = 11


@dataclass
class LineField:
    """Weights of the line features for each label, and of each pair of neighbouring labels."""

    weights: np.ndarray
    steps: np.ndarray


def line_features(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with a word, their word counts, and the number of such lines per text."""
    joined = b"\n".join(documents) + b"\n"
    kinds = _KINDS[np.frombuffer(joined, np.uint8)]
    breaks = np.frombuffer(joined, np.uint8) == 0x0A
    ends = np.flatnonzero(breaks)
    starts = np.concatenate(([0], ends[:-1] + 1))
    blank = kinds == 1
    opens = ~blank
    opens[1:] &= blank[:-1]
    words = np.add.reduceat(opens, starts, dtype=np.int64)
    line = np.repeat(np.arange(len(starts)), ends - starts + 1)
    table = np.bincount(line * N_KINDS + kinds, minlength=len(starts) * N_KINDS).reshape(-1, N_KINDS)
    owner = np.searchsorted(np.cumsum([len(text) + 1 for text in documents]), starts, side="right")
    used = np.flatnonzero(words)
    table, words = table[used].astype(np.float32), words[used]
    signs = np.maximum(table.sum(axis=1) - table[:, 1], 1)
    letters = np.maximum(table[:, 3] + table[:, 4], 1)
    features = np.column_stack((
        np.ones(len(used)), np.log1p(words) / 4, np.minimum(signs / words, 30) / 10,
        table[:, 2] / signs, table[:, 3] / letters, np.minimum(table[:, 5] / words, 3), table[:, 6] / words,
        table[:, 7] / words, table[:, 0] / signs, table[:, 8] / signs, words < 3)).astype(np.float32)
    return features, words, np.bincount(owner[used], minlength=len(documents))


def _by_place(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each line number: the texts (longest first) that have such a line."""
    order = np.argsort(-counts, kind="stable")
    falling = -counts[order]
    for place in range(int(counts.max(initial=0))):
        yield place, order[:np.searchsorted(falling, -place, side="left")]


def viterbi(field: LineField, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Best label of every line; all texts advance line by line together."""
    scores = features @ field.weights.T
    starts = np.cumsum(counts) - counts
    labels = np.zeros(len(features), np.int8)
    came = np.zeros((len(features), 2), np.int8)
    best = np.zeros((len(counts), 2))
    places = list(_by_place(counts))
    for place, active in places:
        at = starts[active] + place
        if place:
            ways = best[active][:, :, None] + field.steps
            came[at] = ways.argmax(axis=1)
            best[active] = ways.max(axis=1) + scores[at]
        else:
            best[active] = scores[at]
    last = best.argmax(axis=1)
    for place, active in reversed(places):
        at = starts[active] + place
        labels[at] = last[active]
        last[active] = came[at, last[active]]
    return labels


def train(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1,
          decay: float = 1e-3) -> LineField:
    """Maximum-likelihood weights by gradient ascent with Adam; ``labels`` holds one label per text."""
    weights, steps = np.zeros((2, features.shape[1])), np.zeros((2, 2))
    if not len(features):
        return LineField(weights, steps)
    starts, places = np.cumsum(counts) - counts, list(_by_place(counts))
    truth = np.repeat(labels, counts)
    seen = np.eye(2)[truth].T @ features
    pairs = np.diag(np.bincount(labels, np.maximum(counts - 1, 0), 2))
    moments = [np.zeros(weights.size + 4), np.zeros(weights.size + 4)]
    for step in range(1, rounds + 1):
        scores = features @ weights.T
        ahead, behind = np.zeros((len(features), 2)), np.zeros((len(features), 2))
        for place, active in places:
            at = starts[active] + place
            ahead[at] = scores[at]
            if place:
                ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + steps, axis=1)
        expected = np.zeros((2, 2))
        for place, active in reversed(places):
            at = starts[active] + place
            more = counts[active] > place + 1
            now, after = at[more], at[more] + 1
            later = (scores[after] + behind[after])[:, None, :] + steps
            behind[now] = np.logaddexp.reduce(later, axis=2)
            joint = ahead[now][:, :, None] + later
            joint -= np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
            expected += np.exp(joint).sum(axis=0)
        marginal = ahead + behind
        marginal = np.exp(marginal - np.logaddexp.reduce(marginal, axis=1)[:, None])
        gradient = np.concatenate(((seen - marginal.T @ features).ravel(), (pairs - expected).ravel())) / len(features)
        gradient -= decay * np.concatenate((weights.ravel(), steps.ravel()))
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights += change[:-4].reshape(weights.shape)
        steps += change[-4:].reshape(2, 2)
    return LineField(weights, steps)


def fit_on_labels(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineField:
    """Train on the texts of at most ``limit`` labelled documents; null labels and texts are left out."""
    drawn = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            features, _, counts = line_features([text.encode() for text in texts(part, "text")])
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("quality").cast(pa.int32()),
                 pa.array([features[b - n:b].tobytes() for b, n in zip(ends, counts, strict=True)], pa.binary())],
                ["doc_id", "quality", "features"])

    found = rows.mapInArrow(run, "doc_id bigint, quality int, features binary").toPandas().sort_values("doc_id")
    tables = [np.frombuffer(raw, np.float32).reshape(-1, N_FEATURES) for raw in found["features"]]
    quality = found["quality"].to_numpy(dtype=np.int64)
    features = np.concatenate(tables) if tables else np.zeros((0, N_FEATURES), np.float32)
    return train(features, np.array([len(t) for t in tables], np.int64), np.where(quality == 1, CONTENT, BOILERPLATE))


_WORD_SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that stand in a window of words which the text holds twice or more, first ones included."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words))
    size = len(words) - window + 1
    groups = codes
    for shift in range(1, window):
        if groups.max() + 1 > (2**62) // len(number):
            groups = np.unique(groups, return_inverse=True)[1]
        groups = groups[:len(groups) - 1] * len(number) + codes[shift:]
    order = np.argsort(groups, kind="stable")
    same = groups[order][1:] == groups[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(size, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:size] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of one text.

    Words end at the six ASCII blanks.  A line counts as repeated if it has a word and equals an earlier one.
    """
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(text.count(c) for c in BLANKS), sum(text.count(c) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words))


def judge(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text",
          content_share: float = CONTENT_SHARE) -> DataFrame:
    """Counts, rule results and the verdict for every text, with the share of its words in content lines.

    Null and empty texts have no words: they fail the rules, and their ``content_share`` is 0.  Ids may be
    null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            documents = texts(part, "_text")
            counts = np.array([measure(text) for text in documents], np.int64)
            features, words, lines = line_features([text.encode() for text in documents])
            content = words * (viterbi(shared.value, features, lines) == CONTENT)
            owner = np.repeat(np.arange(len(documents)), lines)
            share = np.bincount(owner, content, len(documents)) / np.maximum(counts[:, 0], 1)
            failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > REPEATED_PERCENT * counts[:, 0])
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), *(pa.array(column) for column in counts.T), pa.array(failed),
                 pa.array(~failed & (share >= content_share)), pa.array(share)],
                ["_id", *names, "base_failed", "kept", "content_share"])

    kind = source.schema["_id"].dataType.simpleString()
    fields = ", ".join(f"{name} bigint" for name in names)
    found = source.mapInArrow(run, f"_id {kind}, {fields}, base_failed boolean, kept boolean, content_share double")
    return found.withColumnRenamed("_id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether it passes the rules and the line labelling."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, fit_on_labels(docs, read_table(spark, folder, "labels")))
