"""Groups of spelling variants: words one edit apart, found by walking a trie, and the commonest form of each."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import staged

RUN = re.compile("[a-zÀ-ÿ]+")
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held.clear()
        return found

    for batch in batches:
        for text in batch["text"]:
            held.update(RUN.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
            if len(held) > HELD_WORDS:
                yield rows()
    yield rows()


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """Columns (word, n) of the words of `docs` (text): runs of Latin letters, A-Z lower-cased.

    Only words of at least `least_letters` letters that occur `least_count` times are kept. Null texts have none.
    """
    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_counted, "word string, n long")
    return counts.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _half(length: Column, way: Column) -> Column:
    """Letters that a word shares with a neighbour whose edit lies beyond them, read in one way or the other."""
    return F.floor((length + way) / 2).cast("int")


def trie_edges(words: DataFrame) -> DataFrame:
    """Columns (node, letter, child, following, only) of the tries of `words` (way, text).

    A node is a prefix, known by its hash; an edge leads to the prefix with one letter more, and `letter` is empty
    where a word ends. `following` holds the letters that lead on from the child. `only` is the word below an edge that has no
    other. A word's path starts where the shortest neighbour has read half of itself.
    """
    length = F.char_length("text")
    depths = F.sequence(_half(F.greatest(length - 1, F.lit(0)), F.col("way")), length)
    steps = words.select("way", "text", F.explode(depths).alias("depth"))
    prefix = lambda depth: F.xxhash64("way", F.substring(F.col("text"), F.lit(1), depth))
    letter = lambda at: F.substring(F.col("text"), at, F.lit(1))
    return (
        steps.groupBy(prefix(F.col("depth")).alias("node"), letter(F.col("depth") + 1).alias("letter"))
        .agg(
            F.first(prefix(F.col("depth") + 1)).alias("child"),
            F.array_join(F.collect_set(letter(F.col("depth") + 2)), "").alias("following"),
            F.when(F.min("text") == F.max("text"), F.min("text")).alias("only"),
        )
    )


def near_words(words: DataFrame) -> DataFrame:
    """Columns (word, near) of the words of `words` (word) that differ by one inserted, deleted or replaced letter.

    A frontier of states (word, position, node, edits) walks the trie level by level. An edit leaves one half of a word
    alone, so words start at the node of their first half, and at that of their last half in a trie of reversed
    words. Before the edit a state may follow every edge: by its letter, in place of its letter or before it; after
    the edit only its own letter. An edge with one word below ends the walk, as does the end of both words. Each
    pair is found from its shorter word.
    """
    ways = F.explode(F.array(F.struct(F.lit(0).alias("way"), F.col("word").alias("text")), F.struct(F.lit(1).alias("way"), F.reverse("word").alias("text"))))
    read = staged(words.select(ways.alias("x")).select("x.way", "x.text"), "read-words")
    edges = staged(trie_edges(read), "trie-edges")
    start = _half(F.char_length("text"), F.col("way"))
    frontier = read.select("way", "text", start.alias("at"), F.xxhash64("way", F.substring(F.col("text"), F.lit(1), start)).alias("node"), F.lit(0).alias("edits"))
    found = []
    while True:
        own, after = (F.substring(F.col("text"), F.col("at") + i, F.lit(1)) for i in (1, 2))
        step = lambda at, edits: F.struct(at.alias("at"), F.col("child").alias("node"), F.lit(edits).alias("edits"))
        # A step is taken only if the child has an edge for the letter that must come next.
        leads = lambda letter: F.when(letter == "", True).otherwise(F.contains(F.col("following"), letter))
        fresh, inner = F.col("edits") == 0, F.col("letter") != ""
        moves = F.array_compact(F.array(
            F.when(fresh & inner & (F.col("letter") == own), step(F.col("at") + 1, 0)),
            F.when(fresh & inner & (F.col("letter") != own) & (own != "") & leads(after), step(F.col("at") + 1, 1)),
            F.when(fresh & inner & leads(own), step(F.col("at"), 1)),
            F.when(~fresh & inner & (F.col("letter") == own) & leads(after), step(F.col("at") + 1, 1)),
        ))
        met = frontier.join(edges, "node").where(fresh | (F.col("letter") == own))
        single = F.col("only").isNotNull()
        hit = single & (F.levenshtein("text", "only", 1) == 1)
        out = F.when(hit, F.array(F.struct(F.lit(None).cast("int").alias("at"), F.lit(None).cast("long").alias("node"), F.lit(1).alias("edits")))).when(~single, moves)
        reached = met.select("way", "text", F.when(hit, F.col("only")).alias("near"), F.explode(out).alias("x"))
        level = staged(reached.select("way", "text", "near", "x.*"), "frontier")
        found.append(level.where("near IS NOT NULL").select("way", "text", "near"))
        frontier = level.where("near IS NULL").select("way", "text", "at", "node", "edits")
        if frontier.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    forward = lambda name: F.when(F.col("way") == 1, F.reverse(name)).otherwise(F.col(name))
    both = pairs.select(F.explode(F.array(F.struct(forward("text").alias("word"), forward("near").alias("near")), F.struct(forward("near").alias("word"), forward("text").alias("near")))).alias("x"))
    return both.select("x.*").distinct()


def spelling_forms(words: DataFrame, times: float = 2.0) -> DataFrame:
    """Columns (word, n, n_near, form, form_n, root) of every word of `words` (word, n), whose words are distinct.

    n_near counts the words one edit away. `form` is the commonest of them, the first in code-point order among
    equals, if it is at least `times` as common as the word, more than once; else null. `root` is where forms lead
    in the end, the word itself if it has none. An empty table gives no rows.
    """
    words = staged(words.select("word", "n"), "counted-words")
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    around = near_words(words).join(others, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rare = F.col("best.near_n") >= times * F.col("n")
    formed = staged(
        words.join(around, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(rare, F.col("best.near")).alias("form"), F.when(rare, F.col("best.near_n")).alias("form_n"),
        ),
        "forms",
    )
    # Each pass doubles the forms that a root leads over; a form is at least twice as common, so few are needed.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
