"""Classifiers on held-out rows, URL rules and trust, chats and the whole pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adfunnel.llm.chat import chat_digests, format_chats, parse_chat
from adfunnel.llm.quality import marginals, score_quality
from adfunnel.llm.tables import fold, table
from adfunnel.llm.toxicity import score_toxicity
from adfunnel.llm.urls import judge_pages


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_accuracy(spark, odd_dir, score, label):
    docs, labels = table(spark, odd_dir, "documents"), table(spark, odd_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = score(docs.withColumn("score", F.lit("x")), labels, ~held_out)
    assert found.count() == docs.count() and found.where("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    known = found.where(held_out).join(labels.where(f"{label} IS NOT NULL").dropDuplicates(["doc_id"]), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= 0.9
    assert score(docs, labels.limit(0), ~held_out).where("score <> 0.5").count() == 0


def test_marginals_match_all_labelings():
    odds, links = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.7, -0.2], [0.1, 0.4]])
    total = np.zeros(3)
    for labels in np.ndindex(2, 2, 2):
        weight = np.exp(odds[:3] @ np.array(labels) + links[labels[0], labels[1]] + links[labels[1], labels[2]])
        total += weight * np.array(labels)
        total_all = weight if labels == (0, 0, 0) else total_all + weight
    chance, pairs = marginals(odds, np.array([3, 1]), links)
    assert chance == pytest.approx([*(total / total_all), 1 / (1 + np.exp(-0.5))])
    assert pairs.sum() == pytest.approx(2)


def test_rules_and_link_trust(spark):
    # Pages invented for the test: `good` is trusted by rule, `bad` blocked; the others are known by links alone.
    link = '<p><a class="x" href="https://{}/a?b">x</a><a href="/own">y</a>'
    pages = [
        (1, "https://good.com/x", link.format("friend.org")),
        (2, "http://friend.org/", None),
        (3, "https://spam.org/p", link.format("BAD.net")),
        (4, "https://www.bad.net/en/1?q=/fr/", ""),
        (5, "https://bad.net/en/1", ""),
        (6, None, None),
        (7, "no scheme/en/", "<a href="),
        (8, "https://GOOD.com", ""),
        (9, "https://good.com/blocked/x#y", ""),
    ]
    rules = [("allow", "com/"), ("block", "net/en/"), ("block", "good.com/blocked/")]
    rows = {r.page_id: r for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i: (r.rule, r.verdict) for i, r in rows.items()} == {
        1: ("com/", "allow"), 2: (None, "allow"), 3: (None, "block"), 4: ("net/en/", "block"), 5: ("net/en/", "block"),
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: ("good.com/blocked/", "block"),
    }
    assert (rows[4].host, rows[4].path, rows[6].host, rows[7].path, rows[8].path) == ("www.bad.net", "/en/1", "", "", "")


@pytest.mark.parametrize("blocked", [1, 1_300])
def test_distrust_reaches_all_linking_hosts(spark, blocked):
    # Pages invented for the test: a chain of hosts that ends at one of many blocked ones.
    chain = ["a.org", "b.org", "c.org", "d.org", "bad0.net"]
    pages = [(i, f"http://{x}/", f'<a href="http://{y}/">x</a>') for i, (x, y) in enumerate(zip(chain, chain[1:], strict=False))]
    pages += [(100 + i, f"http://bad{i}.net/", "") for i in range(blocked)]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "net/")])
    assert {r.host: r.verdict for r in found.where("page_id < 100").collect()} == dict.fromkeys(chain[:-1], "block")


def test_chats_read_back_exactly(spark):
    # Turns invented for the test, with the format's own control strings in them.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<s>x\n</s> <\\/s> <\\\\s> é😀"), (1, 2, "assistant", ""),
        (2, 5, None, None), (2, None, "a%0Ab\n</s>", "later"), (2, 5, None, None), (3, 1, "assistant", "plain"),
    ]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chats.withColumn("read", parse_chat(F.col("formatted"))).collect()}
    assert [tuple(t) for t in rows[1].read] == [(r, t) for c, _, r, t in turns if c == 1]
    assert [tuple(t) for t in rows[2].read] == [("a%0Ab\n</s>", "later"), ("", ""), ("", "")]
    assert all(r.round_trip for r in rows.values())
    assert rows[3].formatted == "<s>assistant\nplain</s>"
    start, length = rows[3].loss_spans[0]
    assert rows[3].formatted[start - 1 : start - 1 + length] == "plain"
    assert chat_digests(chats).where("conv_id = 1").first().loss_chars == len(turns[1][3])
    assert format_chats(chats.select("conv_id", F.lit(1).alias("turn"), F.lit("a").alias("role"), F.lit("b").alias("text")).limit(0)).count() == 0


def test_quality_stage_keeps_all_without_labels(spark, odd_dir, tmp_path):
    docs = table(spark, odd_dir, "documents")
    table(spark, odd_dir, "labels").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == docs.count()


def test_missing_and_repeated_ids_keep_one_of_each_group(spark, tmp_path):
    # Texts invented for the test; the benchmark item stands in one document that has no id.
    a, b, c, d, item = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcdi")
    docs = spark.createDataFrame([(None, a), (None, b), (7, c), (7, c), (7, d), (9, b), (3, c), (None, item)], "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert {tuple(row) for row in kept.collect()} == {(None, a), (9, b), (3, c), (7, d), (None, item)} and kept.count() == 5
    clean = corpus_pipeline.drop_contaminated(spark, kept, str(tmp_path))
    assert {tuple(row) for row in clean.collect()} == {(None, a), (9, b), (3, c), (7, d)}


def test_pipeline_stages_narrow_the_corpus(spark, odd_dir):
    docs = table(spark, odd_dir, "documents")
    packed = corpus_pipeline.run(spark, odd_dir)
    kept = packed.count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
