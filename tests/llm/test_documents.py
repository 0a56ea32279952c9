"""Document operations against brute force, on small rows with nulls, blanks, copies and clashing columns."""

import itertools
import math
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from adfunnel.llm.decontaminate import find_contamination
from adfunnel.llm.packing import optimal_boundaries, pack, word_count
from adfunnel.llm.sharding import assign_shards, write_shards
from adfunnel.session import scratch_path
from adfunnel.llm.simhash import near_duplicates
from adfunnel.llm.tables import LARGE_ROWS, staged

SCHEMA = "doc_id long, text string, size long, key string, n_tokens int"
BASE = " ".join(f"w{i % 37} v{i}" for i in range(60))


def made_up_texts():
    """Texts invented for the tests: near copies of one, short, blank, very long and repeated ones."""
    near = [BASE.replace(f"v{i}", "changed") for i in range(12)]
    return [*near, BASE, BASE, None, "", " \n\t", "one", "One two", "ÄÖ é x <b>!</b>", "a " * 30_000, *[f"text number {i} of many {i * i}" for i in range(30)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, -1, "x", None) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", 0, None, 1)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [3, 5])
def test_near_duplicate_groups_match_all_pairs(docs, max_bits):
    texts = {row.doc_id: row.text for row in docs.where("doc_id IS NOT NULL").collect()}
    prints = {i: brute_fingerprint(text) for i, text in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        root = {a: min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= max_bits) for a in prints}
    found = near_duplicates(docs, 3, max_bits).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], root[row.doc_id])


def test_shards_fit_and_hold_every_row(spark, docs):
    copies = spark.range(300).select(F.lit(7).cast("long").alias("doc_id"), F.lit("same id, same text").alias("text"))
    rows = docs.select("doc_id", "text").unionByName(copies)
    found = assign_shards(rows, 500).collect()
    assert len(found) == rows.count()
    held = defaultdict(list)
    for row in found:
        held[row.shard].append(row)
    for shard in held.values():
        total = sum(row.n_bytes for row in shard)
        assert total == shard[0].shard_bytes and (total <= 500 or len(shard) == 1)
    assert {row.shard for row in assign_shards(rows, 10**9).collect()} == {""}


def test_written_shards_hold_whole_rows(spark):
    # Made-up rows: one id that repeats, one that is missing, a text above the limit, and columns named like the result's.
    rows = [(i % 40, "x" * (i % 30), i) for i in range(400)] + [(1, "same", 7)] * 60 + [(None, None, 0), (5, "y" * 900, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    path = scratch_path(spark, "shards")
    write_shards(docs, 500, path)
    stored = spark.read.parquet(path).withColumnRenamed("_shard", "name").collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.shard) for r in stored))) == sorted(map(str, rows))
    held = Counter()
    for r in stored:
        held[r.name] += len(r.text or "")
    assert sorted(held.values())[-2] <= 500 < max(held.values()) == 900
    write_shards(docs.limit(0), 500, scratch_path(spark, "no-shards"))


def test_batches_keep_the_budget(docs):
    found = pack(docs, word_count(F.col("text")), 600, buckets=4).collect()
    assert Counter(row.doc_id for row in found) == Counter(row.doc_id for row in docs.collect())
    batches = defaultdict(list)
    for row in found:
        assert row.n_tokens <= row.bucket_length
        batches[row.batch].append(row)
    for rows in batches.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert len(rows) == 1 or len(rows) * rows[0].bucket_length <= 600


def test_boundaries_are_optimal():
    lengths, counts = np.array([1, 3, 4, 9, 10, 30, 31]), np.array([5, 1, 7, 2, 9, 1, 4])

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in zip(lengths, counts, strict=True))

    best = min(padding((*some, 31)) for some in itertools.combinations(lengths[:-1], 2))
    assert padding(optimal_boundaries(lengths, counts, 3)) == best


def test_contamination_matches_brute_force(spark, docs):
    passage = " ".join(f"w{i % 37} v{i}" for i in range(20, 32))
    items = spark.createDataFrame([(1, passage), (10, passage.upper()), (2, "one"), (3, None), (4, ""), (None, "two"), (5, "number 7 of")], "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item in items.where("item_id IS NOT NULL").collect():
        w = words(item.text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(str(item.item_id))
    texts = {row.doc_id: words(row.text) for row in docs.collect()}
    found = find_contamination(docs, items).collect()
    assert len(found) == docs.count()
    for row in found:
        w, hit, seen = texts[row.doc_id], set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(w) - size + 1):
                if found_items := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    seen |= found_items
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (len(w), len(hit), sorted(seen), bool(hit))
    assert not find_contamination(docs, items.limit(0)).where("contaminated").count()


def test_large_rows_are_written_in_small_parts(spark):
    """The index and the groups of queries have rows of megabytes; buffers hold a few of them, not those of a whole file."""
    rows = spark.createDataFrame([(np.random.default_rng(i).bytes(2 << 20),) for i in range(12)], "index binary").coalesce(1)
    [path] = staged(rows, "large-rows", LARGE_ROWS).inputFiles()
    found = pq.ParquetFile(urlparse(path).path).metadata
    parts = [found.row_group(i) for i in range(found.num_row_groups)]
    assert len(parts) > 2 and sum(part.num_rows for part in parts) == 12

