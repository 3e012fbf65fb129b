"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import connected_components
from mailsift.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Blocks of a fingerprint. Close pairs agree on BLOCKS - MAX_BITS of them, here on 21 or 22 bits. Raise it to 7
#: or 8 for billions of documents: keys get longer, and buckets smaller.
BLOCKS = 6
#: Fingerprints of a bucket that are compared with each other. Larger buckets are linked through shared midpoints.
CROWDED = 2_000

_BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is 1 if it is set in over
    half the XXH64 values (seed 42) of the shingles, repeated shingles included. A text of fewer words than a
    shingle is one shingle.
    """
    words = text.lower().split() if text else []  # for bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    last = ends[min(shingle_words, len(ends)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last, strict=False)], "<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8).T
    ones = np.concatenate([np.bincount(lane, minlength=256) @ _BIT_TABLE for lane in lanes])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row; text_hash tells rows with the same doc_id apart."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of(F.col("text").cast("binary")).alias("fingerprint"))


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    Pigeonhole: ``max_bits`` differing bits spoil at most as many blocks, so close pairs share the rest. Each
    fingerprint goes to one bucket for every choice of that many blocks, and pairs in a bucket are verified.
    In a crowded bucket two values at most 2n bits apart share a value at most n bits from either; linking all
    that share one to the smallest of them needs no pairs, and misses none.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: pairs an odd distance apart have no value halfway")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << hi) - (1 << lo) for lo, hi in chosen) for chosen in combinations(list(zip(edges, edges[1:], strict=False)), blocks - max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    fp = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(mask)).alias("shared")) for i, mask in enumerate(signed)])
    keyed = distinct.select(fp.alias("a"), F.inline(keys))
    full = keyed.groupBy("choice", "shared").count().where(F.col("count") > crowded).select("choice", "shared")
    sparse = keyed.join(full, ["choice", "shared"], "left_anti")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = sparse.join(sparse.withColumnRenamed("a", "b"), ["choice", "shared"]).where((F.col("a") < F.col("b")) & near)

    dense = keyed.join(full, ["choice", "shared"], "left_semi").select("a").distinct()
    middle = F.col("a")
    for i in range(max_bits // 2):  # bit 64 stands for no change
        dense = dense.withColumn(f"bit{i}", F.explode(F.sequence(F.col(f"bit{i - 1}") if i else F.lit(0), F.lit(64))))
        middle = middle.bitwiseXOR(F.expr(f"if(bit{i} < 64, shiftleft(1L, bit{i}), 0L)"))
    by_middle = dense.select("a", middle.alias("middle"))
    least = by_middle.groupBy("middle").agg(F.min("a").alias("b"), F.max("a").alias("most")).where("b < most").select("middle", "b")
    stars = by_middle.join(least, "middle").where("a != b").select("a", "b")
    return pairs.select("a", "b").union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id, component, text_hash) of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of at most ``max_bits`` (even) bits;
    component is the smallest fingerprint there. NULL and empty texts have fingerprint 0 and are linked like any
    other. component_id is NULL only where no document of the component has an id. Repeated rows each get a row.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    component = F.coalesce("root", "fingerprint").alias("component")
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", component)
    named = rooted.join(rooted.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every component: that of the smallest doc_id (NULL last, then by text hash)."""
    rows = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = rows.groupBy("component").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text_hash")
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return whole.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
