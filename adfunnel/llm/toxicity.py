"""Toxicity of texts: boosted trees over dense features of insults, address and tone, calibrated to a probability."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.boosting import BoostedTrees
from adfunnel.llm.calibration import calibrated, fit_isotonic
from adfunnel.llm.tables import labelled_sample, staged
from adfunnel.llm.words import words

# Common English insults. Pass another set for other languages or a stricter policy.
INSULTS = frozenset(
    "bastard bitch clown coward creep cretin crap cunt dickhead disgusting dumb dumbass fool freak fuck fucking "
    "garbage hideous idiot idiotic imbecile jerk loser losers lowlife moron moronic parasite pathetic pig prick "
    "retard scum scumbag shit shithead slut stupid trash twat useless vermin vile whore worthless".split()
)
SECOND_PERSON = frozenset("you your yours yourself youre u ur du dich dir dein deine tu te toi ton vous votre usted ustedes tus".split())
# Words between an insult and a word of address that count as close.
NEAR = 5
WINDOW = 50

PUNCTUATION = string.punctuation.encode()
_SPACED = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
# Digits and signs that stand in for letters.
_LETTERS = bytes.maketrans(b"013457@$!", b"oieastasi")
_DELETED = bytes(c for c in PUNCTUATION if c not in b"@$!")
_MASKED = re.compile(rb"[a-z]+[*#@$%_.-]+[a-z]+")


def _unmasked(token: bytes, insults: frozenset[bytes]) -> bool:
    """True if a word with signs in place of letters reads as an insult."""
    shape = re.compile(re.sub(rb"[^a-z]", b".", token))
    return any(shape.fullmatch(word) for word in insults)


def features(text: bytes | None, insults: frozenset[bytes], address: frozenset[bytes], learned: frozenset[bytes]) -> list[float]:
    """Dense features of a text: how many insults and telling words, how close to words of address, and the tone's rates."""
    text = text or b""
    low = text.lower()
    words = low.translate(_SPACED).split()
    many, size = len(words) or 1, len(text) or 1
    hits = [i for i, word in enumerate(words) if word in insults] if not insults.isdisjoint(words) else []
    bare = low.translate(_LETTERS, _DELETED).split()
    hidden = 0 if insults.isdisjoint(bare) else sum(word.rstrip(b"i") in insults or word in insults for word in bare)
    hidden = max(0, hidden - len(hits)) + sum(_unmasked(token, insults) for token in _MASKED.findall(low))
    called = [i for i, word in enumerate(words) if word in address] if not address.isdisjoint(words) else []
    near = 0
    if hits and called:
        spots = np.array(called)
        near = sum(int(np.abs(spots - i).min() <= NEAR) for i in hits)
    at = np.array(hits, int)
    dense = int((np.searchsorted(at, at + WINDOW) - np.arange(len(at))).max()) if hits else 0
    told = [word for word in words if word in learned]
    letters = len(text) - len(text.translate(None, string.ascii_letters.encode()))
    capitals = len(text) - len(text.translate(None, string.ascii_uppercase.encode()))
    signs = len(text) - len(text.translate(None, PUNCTUATION))
    return [
        len(hits) / many, float(len(hits)), float(len({words[i] for i in hits})), float(dense),
        len(told) / many, float(len(told)), float(len(set(told))), hidden / many, float(hidden), near / many, float(near), len(called) / many,
        capitals / (letters or 1), signs / size, text.count(b"!") / size, float(np.log1p(many)),
    ]


def _matrix(texts: list[bytes | None], *lists: frozenset[str]) -> np.ndarray:
    insults, address, learned = (frozenset(word.encode() for word in words) for words in lists)
    return np.array([features(text, insults, address, learned) for text in texts], float).reshape(len(texts), -1)


def telling_words(sample: DataFrame, most: int = 2_000, least: int = 4, times: float = 8.0) -> frozenset[str]:
    """Words that stand in at least `least` toxic texts of a labelled sample, and `times` as often as in others.

    They extend the word list to languages it doesn't cover. Texts count once each, whatever their copies.
    """
    texts = sample.dropDuplicates(["text"])
    toxic, every = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < every:
        return frozenset()
    counts = texts.select("label", F.explode(F.array_distinct(words(F.col("text")))).alias("word")).groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("all"))
    odds = (F.col("bad") / toxic) / ((F.col("all") - F.col("bad") + 0.5) / (every - toxic))
    found = counts.where((F.col("bad") >= least) & (odds >= times)).orderBy(F.desc("bad"), "word").limit(most)
    return frozenset(row["word"] for row in found.collect())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: Column,
    rows: int = 20_000,
    insults: frozenset[str] = INSULTS,
    address: frozenset[str] = SECOND_PERSON,
) -> Callable[[Column], Column]:
    """A function from a text column to its probability of being toxic.

    Learns `toxic` of `labels` (doc_id, toxic) from at most `rows` labelled documents for which `training`
    holds. Calibrated on predictions for rows that a model has not seen. Without labelled rows every text
    scores one half.
    """

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(_matrix(texts.to_pylist(), insults, address, learned)), pa.list_(pa.float64()))

    sample = staged(labelled_sample(docs, labels, "toxic", training, rows), "toxicity-sample")
    learned = telling_words(sample) - insults
    seen = sample.select("doc_id", "label", measured(F.col("text").cast("binary")).alias("x")).toPandas().sort_values("doc_id")
    if seen.empty:
        return lambda text: F.lit(0.5)
    x, y = np.vstack(seen["x"]), seen["label"].to_numpy(float)
    parts, unseen = np.arange(len(y)) % 3, np.zeros(len(y))
    for part in range(min(3, len(y))):
        unseen[parts == part] = BoostedTrees().fit(x[parts != part], y[parts != part]).score(x[parts == part]) if len(y) > 3 else 0.0
    points, model = fit_isotonic(unseen, y), BoostedTrees().fit(x, y)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(calibrated(points, model.score(_matrix(texts.to_pylist(), insults, address, learned))))

    return lambda text: score(text.cast("binary"))


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, threshold: float = 0.7) -> DataFrame:
    """Columns (doc_id, score, predicted) for every row of `docs` (doc_id, text), judged by its text alone.

    Null texts score as empty ones. `training` says which labelled rows may be learned from.
    """
    toxic = train_toxicity(docs, labels, training)
    return docs.select("doc_id", toxic(F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
