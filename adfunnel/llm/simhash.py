"""Near-duplicate groups by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.components import connected_components
from adfunnel.llm.tables import staged

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once: bounds the memory for one very long text.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number; no words give zero.

    Words are parted by ASCII white space, A-Z lower-cased. A bit is set if over half of the
    shingles' hashes have it. A text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK):
        n = min(BLOCK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED, n)), np.uint64, n)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprint_column(shingle: int) -> Callable[[Column], Column]:
    """The fingerprint of a binary column, as the signed long with the same bits."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(text.as_py(), shingle) for text in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return compute


def segments(value: Column, max_bits: int) -> list[tuple[Column, int]]:
    """The value cut into so few segments that, of two values `max_bits` apart, one segment differs in at most a bit."""
    parts = max_bits // 2 + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [
        (F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1 if parts > 1 else -1)), high - low)
        for low, high in zip(edges, edges[1:], strict=False)
    ]


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of the `node` of fingerprints that differ in 1 to `max_bits` bits.

    `prints` has distinct long values `print` and their `node`. Each segment is indexed as it is; on the
    other side stand its variants with one set bit deleted, and itself. Segments a bit apart meet as one's
    variant and the other's plain value, equal ones as plain values. Pairs that meet are verified on all
    bits inside the join, which adaptive execution can split where many share a segment.
    """
    cut = segments(F.col("print"), max_bits)
    plain = prints.select(
        F.col("node").alias("b"),
        F.col("print").alias("other"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("part"), part.alias("value")) for i, (part, _) in enumerate(cut)])).alias("key"),
    )

    def variants(i: int, part: Column, width: int) -> Column:
        deleted = [F.when(F.getbit(part, F.lit(bit)) == 1, part.bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), bit))) for bit in range(width)]
        return F.transform(F.array_compact(F.array(part, *deleted)), lambda v: F.struct(F.lit(i).alias("part"), v.alias("value")))

    index = prints.select(
        F.col("node").alias("a"),
        "print",
        F.explode(F.concat(*[variants(i, part, width) for i, (part, width) in enumerate(cut)])).alias("key"),
    )
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    return index.join(plain, (index.key == plain.key) & apart.between(1, max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Columns (doc_id, fingerprint, component_id) of every row of `docs` (doc_id, text).

    Documents are linked if their fingerprints differ in at most `max_bits` bits; component_id is the
    smallest doc_id reachable over links. Equal fingerprints count as one node, so copies never form
    pairs. Null and blank texts have fingerprint zero and are linked like any others. A row without a
    doc_id gets the component of its fingerprint, null if no row of it has an id.
    """
    prints = staged(docs.select("doc_id", fingerprint_column(shingle)(F.col("text").cast("binary")).alias("print")), "fingerprints")
    nodes = staged(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    roots = connected_components(linked_fingerprints(nodes.where("node IS NOT NULL"), max_bits))
    grouped = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(grouped, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
