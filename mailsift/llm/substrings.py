"""Removal of long passages that an earlier document has too, by matching against suffix automata."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.bitmaps import collect_bits, has_bits
from mailsift.llm.suffix_automaton import SuffixAutomaton
from mailsift.llm.word_windows import anchored_runs, word_hashes
from mailsift.session import cut_lineage

WINDOW = 50
#: Size of each set of anchors that is sent to all tasks (16 MB). Anchors that share a bit only cost some work.
BITS = 1 << 27
#: Runs of one anchor that share an automaton. The windows of a more frequent anchor are looked up one by one.
CROWDED = 20_000


def _spot(anchors: np.ndarray) -> np.ndarray:
    return (anchors.view("<u8") & np.uint64(BITS - 1)).astype(np.int64)


def _runs(docs: DataFrame, window: int, known=None, positions: bool = False, words: bool = False) -> DataFrame:
    """Runs of neighbouring windows with a common anchor: row, doc, anchor and content (a hash of the run's words).

    ``known`` holds the sets of repeated, varied and crowded anchors; only repeated ones are returned then, and
    crowded ones as single windows that are their own anchors. ``positions`` adds start and windows, else a text's equal
    runs are returned once. ``words`` adds the word hashes of varied anchors.
    """
    columns = ["row", "doc", "anchor", "content", *["start", "windows"] * positions, *["words"] * words]

    def of_text(hashes: np.ndarray) -> Iterator[tuple]:
        anchors, starts, counts = anchored_runs(hashes, window)
        varied = np.zeros(len(anchors), bool)
        if known:
            repeated, varied, crowded = (has_bits(bits, _spot(anchors)) for bits in known.value)
            single = repeated & crowded
            owner = np.repeat(np.flatnonzero(single), counts[single])
            each = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[single], counts[single], strict=True)] or [np.zeros(0, np.int64)])
            whole = repeated & ~crowded
            anchors, varied = np.concatenate([anchors[whole], anchors[owner]]), np.concatenate([varied[whole], np.zeros(len(owner), bool)])
            starts, counts = np.concatenate([starts[whole], each]), np.concatenate([counts[whole], np.ones(len(owner), np.int64)])
            own = np.arange(len(anchors)) >= whole.sum()
        seen = set()
        for i, (anchor, start, count) in enumerate(zip(anchors.view("<i8").tolist(), starts.tolist(), counts.tolist(), strict=True)):
            run = hashes[start : start + count + window - 1].tobytes()
            content = int.from_bytes(blake2b(run, digest_size=8).digest(), "little", signed=True)
            if positions or content not in seen:
                seen.add(content)
                yield content if known and own[i] else anchor, content, *[start, count] * positions, *[run if varied[i] else None] * words

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[i : i + 500] for whole in batches for i in range(0, len(whole), 500)):
            keys = zip(batch.row.tolist(), batch.doc.tolist(), word_hashes(list(batch.text)), strict=True)
            yield pd.DataFrame([(row, doc, *run) for row, doc, hashes in keys for run in of_text(hashes)], columns=columns)

    schema = "row long, doc long, anchor long, content long" + ", start long, windows long" * positions + ", words binary" * words
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), order.alias("doc"), F.col("text").cast("binary").alias("text")).mapInPandas(find, schema)


def _earlier_windows(contents: DataFrame, window: int) -> DataFrame:
    """(anchor, content, first, earlier): which windows of a run also start in a document before its first one, as bits.

    ``contents`` has a row for each different run, with the first document that has it. The runs of an anchor are
    a shard of the corpus: in order of documents, each is matched against the automaton of those before it.
    """

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch.anchor.tolist(), batch["first"].tolist(), batch.content.tolist(), batch.words, strict=True))
        out: list[tuple] = []
        for anchor, shard in groupby(rows, key=lambda row: row[0]):
            automaton, waiting = SuffixAutomaton(), []
            for first, of_doc in groupby(shard, key=lambda row: row[1]):
                for words in waiting:
                    automaton.add(words)
                waiting = []
                for _, _, content, run in of_doc:
                    words = np.frombuffer(run or b"", "<u8").tolist()
                    found = automaton.matches(words) if len(automaton.length) > 1 else ()
                    out.append((anchor, content, first, sum(1 << (i - window + 1) for i, size in enumerate(found) if size >= window)))
                    waiting.append(words)
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["anchor", "content", "first", "earlier"])
                out = []
        yield pd.DataFrame(out, columns=["anchor", "content", "first", "earlier"])

    ordered = contents.repartition("anchor").sortWithinPartitions("anchor", "first", "content").select("anchor", "first", "content", "words")
    return ordered.mapInPandas(match, "anchor long, content long, first long, earlier long")


def repeated_windows(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """(row, starts): for rows of ``docs`` (doc_id, text), where the windows start that an earlier document has too.

    ``row`` is xxhash64(doc_id, text); ``starts`` is an array of (start, earlier), a bit mask of windows from start on.
    """
    if not 2 <= window <= 120:
        raise ValueError("window must be 2 to 120 words, so that the windows of a run fit a bit mask")
    found = _runs(docs, window).groupBy("anchor").agg(
        (F.min("doc") < F.max("doc")).alias("repeated"), (F.min("content") < F.max("content")).alias("varied"), F.count("*").alias("n")
    )
    found = cut_lineage(found.where("repeated").select("anchor", "varied", (F.col("varied") & (F.col("n") > crowded)).alias("crowded")))
    spot = F.col("anchor").bitwiseAND(F.lit(BITS - 1))
    sets = [collect_bits(found.where(which), spot, BITS) for which in ("true", "varied", "crowded")]
    known = docs.sparkSession.sparkContext.broadcast(sets)

    contents = _runs(docs, window, known, words=True).groupBy("anchor", "content").agg(F.min("doc").alias("first"), F.first("words").alias("words"))
    runs = _runs(docs, window, known, positions=True).join(_earlier_windows(contents, window), ["anchor", "content"])
    every = F.expr("shiftleft(1L, cast(windows as int)) - 1")
    runs = runs.withColumn("earlier", F.when(F.col("doc") > F.col("first"), every).otherwise(F.col("earlier"))).where("earlier != 0")
    return runs.groupBy("row").agg(F.collect_set(F.struct("start", "earlier")).alias("starts"))


def _without(text: Column, starts: Column, window: int) -> Column:
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, masks in zip(texts, found, strict=True):
            words = (text or b"").split()
            change = np.zeros(len(words) + 1, np.int64)
            for item in masks if masks is not None else ():
                at = item["start"] + np.flatnonzero([item["earlier"] >> i & 1 for i in range(item["earlier"].bit_length())])
                change[at] += 1
                change[at + window] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return cut(text.cast("binary"), starts)


def remove_repeats(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """doc_id, n_words, n_removed and kept for every row of ``docs`` (doc_id, text).

    Every word in a run of ``window`` words that also starts in a document with a smaller doc_id is removed,
    judged on the texts as they came; kept joins the others by one space. NULL texts have no words; a NULL doc_id comes after all
    others; rows with the same doc_id don't count as earlier than each other.
    """
    found = repeated_windows(docs, window, crowded)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).join(found, "row", "left")
    return rows.select("doc_id", _without(F.col("text"), F.col("starts"), window).alias("cut")).select("doc_id", "cut.*")
