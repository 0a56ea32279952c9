"""Documents that hold passages of benchmark items, found by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import staged
from adfunnel.llm.words import WORD, with_value, words
from adfunnel.operators.joins import small_side_join


def _positions(values: Column, size: Column) -> Column:
    """Where runs of `size` elements start in an array."""
    return F.when(F.size(values) >= size, F.sequence(F.lit(0), F.size(values) - size)).otherwise(F.array().cast("array<int>"))


def grams(values: Column, size: int) -> Column:
    """Hashes of all runs of `size` elements; an array that is shorter has none."""
    return with_value(
        values,
        lambda v: F.transform(_positions(v, F.lit(size)), lambda i: F.xxhash64(*[F.get(v, i + k) for k in range(size)])),
    )


def winnow(hashes: Column, window: int) -> Column:
    """The least value of every `window` consecutive hashes, each once; fewer hashes have none.

    Two arrays that share so many consecutive hashes share their least value.
    """
    return with_value(
        hashes,
        lambda v: F.array_distinct(
            F.transform(_positions(v, F.lit(window)), lambda i: F.array_min(F.array(*[F.get(v, i + k) for k in range(window)])))
        ),
    )


def _runs(values: Column, size: Column) -> Column:
    """All runs of `size` words as structs of their position and text; words hold no blanks, so the text is exact."""
    return F.transform(
        _positions(values, size),
        lambda i: F.struct(i.alias("at"), F.array_join(F.slice(values, i + 1, size), " ").alias("run")),
    )


def _covered(hits: Column) -> Column:
    """Number of positions covered by sorted (at, size) runs."""
    return F.aggregate(
        hits,
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, hit: F.struct(
            F.greatest(seen["end"], hit["at"] + hit["size"]).cast("long").alias("end"),
            (seen["n"] + F.greatest(F.lit(0), hit["at"] + hit["size"] - F.greatest(seen["end"], hit["at"]))).cast("long").alias("n"),
        ),
        lambda seen: seen["n"],
    )


def find_contamination(docs: DataFrame, items: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """Columns (doc_id, n_words, n_hit, item_ids, contaminated) for every row of `docs` (doc_id, text).

    A window is `span` consecutive words of an item (`items`: item_id, text), or the whole item if it is
    shorter. n_hit counts the document's words inside any occurrence of a window; item_ids lists, sorted as
    text, the items with occurring windows. Null and blank texts have no words, items without words or id
    have no windows, and rows that repeat an id are judged each by its own text.

    Texts that share a winnowed fingerprint with an item are candidates: every span of `span` shared words
    leaves one. A candidate's runs of words are then compared in full, which extends the hits to all windows.
    """
    tested = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    size = F.least(F.size("w"), F.lit(span))
    windows = staged(
        tested.where(F.size("w") > 0)
        .select("item_id", size.alias("size"), F.explode(_runs(F.col("w"), size)).alias("found"))
        .groupBy("found.run", "size")
        .agg(F.collect_set("item_id").alias("items")),
        "benchmark-windows",
    )
    # Sizes of windows below `span`: nine numbers at most, for the default.
    short = sorted(row["size"] for row in windows.where(F.col("size") < span).select("size").distinct().collect())

    def prints(values: Column) -> Column:
        return F.concat(winnow(grams(values, gram), span - gram + 1), *[grams(values, n) for n in short])

    marks = windows.select(F.explode(prints(F.split("run", " "))).alias("print")).distinct()
    texts = docs.select(F.coalesce("doc_id", F.lit(0)).alias("id"), "text")
    shared = texts.select("id", F.explode(with_value(words(F.col("text")), prints)).alias("print"))
    candidates = staged(small_side_join(shared, marks, "print", "left_semi").select("id").distinct(), "candidates")

    near = small_side_join(texts, candidates, "id", "left_semi").select("id", F.xxhash64("text").alias("mark"), words(F.col("text")).alias("w"))
    runs = near.distinct().select(
        "id",
        "mark",
        F.explode(F.concat(*[_runs(F.col("w"), F.lit(n)) for n in [span, *short]])).alias("found"),
    )
    hits = (
        small_side_join(runs.select("id", "mark", "found.at", "found.run"), windows, "run", "inner")
        .groupBy("id", "mark")
        .agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("hits"), F.collect_set("items").alias("items"))
        .select("id", "mark", _covered(F.col("hits")).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"))
    )
    counted = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("mark"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    return small_side_join(counted, staged(hits, "hits"), ["id", "mark"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
