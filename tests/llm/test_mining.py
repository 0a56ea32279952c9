"""Source mixes, spelling variants and hard negatives, against plain Python. All rows are made up."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adfunnel.llm.mixing import flight, mix_sources, source_targets
from adfunnel.llm.negatives import bounds, hard_negatives, hilbert_index
from adfunnel.llm.spelling import count_words, spelling_forms


def test_targets_never_exceed_what_a_source_can_give(spark):
    rows = [("a", 100, 3.0), ("b", 1000, 1.0), ("c", 10, 2.0), (None, 500, 3.0), ("e", 0, 1.0)]
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), 1.5, 2.0).collect()}
    # a, c and the nameless source are full; b has the rest.
    assert found == pytest.approx({"a": 200, "c": 20, None: 1000, "b": 1.5 * 1610 - 1220, "e": 0})


def test_flight_keeps_both_totals():
    random_ = np.random.default_rng(3)
    for n in (0, 1, 2, 5, 40, 2000):
        sizes = np.sort(random_.integers(0, 50, n) ** 3)[::-1]
        chances = random_.random(n)
        moved = flight(chances, sizes, np.random.default_rng(5))
        assert ((moved > 1e-9) & (moved < 1 - 1e-9)).sum() <= 2
        assert moved.sum() == pytest.approx(chances.sum()) and moved @ sizes == pytest.approx(chances @ sizes)


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    random.seed(1)
    rows = [(i, random.choice(["x", "y", None]), random.randint(0, 400)) for i in range(3000)] + [(7, "x", 5)] * 40 + [(None, "y", None), (-1, "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int").withColumn("taken", F.lit("clash"))
    weights = spark.createDataFrame([("x", 3.0), ("y", 1.0), (None, 2.0)], "source string, weight double")
    first = mix_sources(docs, F.col("size"), weights, 1.5, 2.0).collect()
    assert len(first) == len(rows) and all(r.taken == r.copies * r.size <= 2 * r.size for r in first)
    for source in ("x", "y", None, "z"):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    again = mix_sources(docs.repartition(7), F.col("size"), weights, 1.5, 2.0).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    assert mix_sources(docs.limit(0), F.col("size"), weights, 1.5, 2.0).count() == 0


def test_parts_of_a_large_source_are_joined(spark):
    from adfunnel.llm.mixing import balanced_sample

    docs = spark.range(500).select(F.lit(1).cast("long").alias("stratum"), "id", (F.col("id") % 37).alias("size"), F.lit(0.4).cast("double").alias("chance"))
    found = balanced_sample(docs, part_rows=20).collect()
    assert len(found) == 500 and abs(sum(round(r.chance) for r in found) - 200) <= 1
    assert abs(sum(round(r.chance) * r.size for r in found) - 0.4 * sum(r.size for r in found)) <= 5


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_forms_match_all_pairs(spark):
    random.seed(4)
    words = {"".join(random.choices("abé", k=random.randint(1, 6))) for _ in range(150)} | {"a" * n for n in range(1, 30)} | {"x" * 40 + "y" * 40, "x" * 40 + "y" * 39}
    rows = {word: random.randint(3, 60) for word in words}
    found = {r.word: r for r in spelling_forms(spark.createDataFrame(list(rows.items()), "word string, n long").withColumn("near", F.lit(1))).collect()}
    assert set(found) == words
    best = {}
    for word in words:
        close = [other for other in words if near(word, other)]
        top = min(close, key=lambda other: (-rows[other], other), default=None)
        best[word] = top if top and rows[top] >= 2 * rows[word] else None
        assert (found[word].n_near, found[word].form, found[word].form_n) == (len(close), best[word], rows.get(best[word]))
    for word in words:
        root = word
        while best[root]:
            root = best[root]
        assert found[word].root == root


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Straße ÉCOLE school's " * 1000,), (None,), ("",), ("school-Straße",), ("x×÷y",)]
    found = {r.word: r.n for r in count_words(spark.createDataFrame(texts, "text string").withColumn("n", F.lit(0)), 2, 1).collect()}
    # Only A-Z are lower-cased; the signs × and ÷ lie in the range of letters.
    assert found == {"straße": 1001, "École": 1000, "school": 1001, "x×÷y": 1}
    assert count_words(spark.createDataFrame([], "text string"), 2, 1).count() == 0


def test_curve_visits_each_cell_next_to_the_last():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = cells[np.argsort(hilbert_index(cells, 3))]
    assert sorted(hilbert_index(cells, 3)) == list(range(512)) and (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_vector_of_a_block():
    random_ = np.random.default_rng(2)
    block, asked = random_.integers(-9, 9, (20, 6)), random_.integers(-9, 9, (10, 6)).astype(float)
    down, up = bounds(asked, block.min(0), block.max(0))
    scores = asked @ block.T
    assert (scores >= down[:, None]).all() and (scores <= up[:, None]).all()


def test_negatives_match_all_pairs(spark):
    random_ = np.random.default_rng(6)
    vectors = random_.integers(-4, 12, (900, 5)).tolist()
    vectors[100:300] = [vectors[100]] * 200
    labels = [i % 3 if i != 899 else 7 for i in range(900)]
    frame = spark.createDataFrame([(i, labels[i], vectors[i]) for i in range(900)] + [(2000, None, [1] * 5), (2050, 1, None)], "id long, label int, vector array<int>")
    found = sorted(map(tuple, hard_negatives(frame.withColumn("score", F.lit("clash")), F.col("id") % 50 == 0).collect()))
    x, want = np.array(vectors), []
    for anchor in range(0, 900, 50):
        scores = x @ x[anchor]
        order = sorted(range(900), key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            p = scores[positive]
            close = [i for i in order if labels[i] != labels[anchor] and 50 * p <= 100 * scores[i] <= 95 * p][:3]
            want += [(anchor, positive, k + 1, i, int(p), int(scores[i])) for k, i in enumerate(close)]
    assert found == sorted(want) and found
    assert hard_negatives(frame.limit(0), F.col("id") % 50 == 0).count() == 0
