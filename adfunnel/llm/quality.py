"""Text quality: a linear-chain conditional random field labels lines, and documents take their lines' average."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.calibration import calibrated, fit_isotonic
from adfunnel.llm.tables import labelled_sample, staged

# Lines of a piece that is learned from; scoring takes whole documents.
PIECE_LINES = 64
STEPS = 250
_CAPITALS, _LETTERS, _DIGITS = (x.encode() for x in (string.ascii_uppercase, string.ascii_letters, string.digits))
_STOPS, _SIGNS = b".,;:?'\"-()", bytes(c for c in string.punctuation.encode() if c not in b".,;:?'\"-()")


def line_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, bytes) of a text's lines that are not blank; a text without any counts as one empty line.

    Each line has its own features and those of the lines before and after it.
    """
    seen: set[bytes] = set()
    rows, sizes = [], []
    for line in (text or b"").split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, many = len(line), len(words)
        capitals = size - len(line.translate(None, _CAPITALS))
        letters = size - len(line.translate(None, _LETTERS))
        signs = size - len(line.translate(None, _SIGNS))
        stops = size - len(line.translate(None, _STOPS))
        digits = size - len(line.translate(None, _DIGITS))
        rows.append([
            1.0, capitals / (letters + 1), min(1.0, 5 * signs / size), 5 * stops / size, digits / size, min(20, size / many) / 10,
            np.log1p(many) / 5, len(set(words)) / many, float(line in seen), float(line.rstrip()[-1:] in (b".", b"?", b"!")),
            float(signs > 0.5 * many), float(many < 4),
        ])
        sizes.append(size)
        seen.add(line)
    own = np.array(rows or [[0.0] * 12], np.float32)
    edge = np.zeros((1, own.shape[1]), np.float32)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), np.array(sizes or [1], np.float64)


def marginals(odds: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: each position's chance of label 1, and expected label pairs.

    `odds` holds the chains one after another, `lengths` their sizes, `links` the 2 x 2 scores of neighbours.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    sizes, step = lengths[order], np.exp(links)
    own = np.column_stack([np.exp(-np.clip(odds, -30, 30) / 2), np.exp(np.clip(odds, -30, 30) / 2)])
    ahead, back = np.empty_like(own), np.ones_like(own)
    longest = int(sizes[0]) if len(sizes) else 0
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(longest)]
    for t in range(longest):
        at = first[: active[t]] + t
        value = own[at] if t == 0 else (ahead[at - 1] @ step) * own[at]
        ahead[at] = value / value.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[: active[t]] + t
        later = own[at] * back[at]
        value = later @ step.T
        joint = ahead[at - 1][:, :, None] * step * later[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back[at - 1] = value / value.sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


def fit_chain(x: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """(weights, links) of the field, by Adam on the penalised likelihood of all lines' labels."""
    y, ends = labels.astype(float), np.cumsum(lengths)
    inner = np.ones(len(y), bool)
    inner[ends - 1] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at], labels[at + 1]), 1)
    value = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        chance, pairs = marginals(x @ value[:-4], lengths, value[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (y - chance), (seen - pairs).ravel()]) / len(y) - 1e-3 * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return value[:-4], value[-4:].reshape(2, 2)


def document_scores(texts: pa.Array, weights: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The share of each text, by length, that stands in good lines."""
    found = [line_features(text.as_py()) for text in texts]
    if not found:
        return np.zeros(0)
    lengths = np.array([len(sizes) for _, sizes in found])
    chance, _ = marginals(np.concatenate([x @ weights for x, _ in found]), lengths, links)
    sizes = np.concatenate([sizes for _, sizes in found])
    starts = np.cumsum(lengths) - lengths
    return np.add.reduceat(chance * sizes, starts) / np.add.reduceat(sizes, starts)


def train_quality(docs: DataFrame, labels: DataFrame, training: Column, rows: int = 8_000, unlearned: float = 0.5) -> Callable[[Column], Column]:
    """A function from a text column to its probability of good quality.

    Learns `quality` of `labels` (doc_id, quality) from at most `rows` labelled documents for which
    `training` holds: lines take their document's label, in at most `rows` pieces of PIECE_LINES lines.
    The documents' averages are then calibrated. Without labelled rows every text scores `unlearned`.
    """
    sample = staged(labelled_sample(docs, labels, "quality", training, rows).withColumn("text", F.col("text").cast("binary")), "quality-sample")

    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array) -> pa.Array:
        found = (line_features(text.as_py())[0] for text in texts)
        return pa.array([[x[i : i + PIECE_LINES].tobytes() for i in range(0, len(x), PIECE_LINES)] for x in found], pa.list_(pa.binary()))

    cut = sample.select("doc_id", "label", F.posexplode(pieces("text")).alias("piece", "lines"))
    seen = cut.orderBy(F.xxhash64("doc_id", "piece"), "doc_id", "piece").limit(rows).toPandas()
    if seen.empty:
        return lambda text: F.lit(unlearned)
    x = [np.frombuffer(lines, np.float32).reshape(-1, 36) for lines in seen["lines"]]
    lengths = np.array([len(lines) for lines in x])
    weights, links = fit_chain(np.vstack(x).astype(float), lengths, np.repeat(seen["label"].to_numpy(int), lengths))

    @F.arrow_udf("double")
    def raw(texts: pa.Array) -> pa.Array:
        return pa.array(document_scores(texts, weights, links))

    known = sample.select("label", raw("text").alias("score")).toPandas()
    points = fit_isotonic(known["score"].to_numpy(), known["label"].to_numpy(float))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(calibrated(points, document_scores(texts, weights, links)))

    return lambda text: score(text.cast("binary"))


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, threshold: float = 0.7) -> DataFrame:
    """Columns (doc_id, score, predicted) for every row of `docs` (doc_id, text), judged by its text alone.

    Null and blank texts score as one empty line. `training` says which labelled rows may be learned from.
    """
    good = train_quality(docs, labels, training)
    return docs.select("doc_id", good(F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
