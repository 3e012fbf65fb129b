"""Packing token sequences: documents are cut into windows, and what is left is packed by best-fit decreasing."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.session import scratch_path

WINDOW = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
#: Pieces that one task packs, on average. More waste less at the ends, fewer take less memory.
GROUP_PIECES = 100_000
#: Different words whose token ids a task remembers.
CACHED_WORDS = 1_000_000
#: Token ids that a task holds before it hands them on.
FRAME_BYTES = 4 << 20
#: Letters that have one form and one lower case.
PLAIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-level vocabularies write bytes that aren't printable in Latin-1 as the letters from U+0100 on.
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer:
    """Token ids of UTF-8 texts as little-endian 32-bit integers, remembered word by word.

    Right for byte-level tokenizers that drop white space and case, and split between letters and punctuation. The ids of a
    text are then those of its words, and those of a word are its letters' and its last punctuation's; most have been seen before.
    Plain letters are one piece to such a tokenizer, so they go straight to its model.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cached_words, self.known, self.parts = cached_words, {}, {}

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        for text in texts:
            words = (text or b"").split()
            new = set(words).difference(self.known)
            if len(self.known) + len(new) > self.cached_words:
                self.known, self.parts, new = {}, {}, set(words)
            if new:
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        split = {word: _word_parts(word.decode("utf-8", "replace")) for word in words}
        new = list({part for parts in split.values() for part in parts}.difference(self.parts))
        plain, new = [p for p in new if PLAIN_LETTERS.fullmatch(p)], [p for p in new if not PLAIN_LETTERS.fullmatch(p)]
        for part in plain:
            piece = part.lower()
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            self.parts[part] = np.array([token.id for token in self.tokenizer.model.tokenize(piece)], "<u4").tobytes()
        for start in range(0, len(new), 10_000):
            found = self.tokenizer.encode_batch_fast(new[start : start + 10_000], add_special_tokens=False)
            self.parts.update(zip(new[start : start + 10_000], (np.array(e.ids, "<u4").tobytes() for e in found), strict=True))
        self.known.update((word, b"".join([self.parts[part] for part in parts])) for word, parts in split.items())


def _word_parts(word: str) -> tuple[str, ...]:
    """The word, cut before its last punctuation where a letter stands; ASCII in lower case, except for special tokens."""
    if "<|" in word:
        return (word,)
    if word.isascii():
        word = word.lower()
    core = word.rstrip(".,!?;:#$%&*")
    return (core, word[len(core) :]) if core != word and core[-1:].isalpha() else (word,)


class OpenWindows:
    """Windows with room left, by room: a segment tree over all capacities finds the tightest one that fits."""

    def __init__(self, window: int):
        self.window, self.leaves = window, 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)  # open windows below each node
        self.ids: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, room: int, window_id: int) -> None:
        if room:
            self.ids[room].append(window_id)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, id) of an open window with the least room that is at least ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: go up until there is something further right
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.ids[room].pop()


def best_fit(lengths: Iterable[int], window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """(window number, offset) of every piece. Lengths must descend and not exceed the window."""
    tree, used = OpenWindows(window), 0
    for length in lengths:
        room, number = tree.take(length) or (window, used)
        used += number == used
        tree.put(room - length, number)
        yield number, window - room


def cut_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Token pieces of every row of ``docs`` (doc_id, text): full windows first, then what is left.

    Each document ends with END_ID, so a NULL or empty text is one token. Returns doc_id, start, length,
    ids_crc32, doc_tokens and text_hash; ``with_ids`` adds the ids themselves as little-endian 32-bit integers.
    """
    definition = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text(encoding="utf-8")
    columns = ["doc_id", "text_hash", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "string"})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(definition)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text_hash, ids in zip(batch.doc_id, batch.text_hash, tokenizer.encode(list(batch.text)), strict=True):
                ids += END_ID.to_bytes(4, "little")
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    rows.append((doc_id, text_hash, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *[piece] * with_ids))
                    held += len(piece) * with_ids
                    if held > FRAME_BYTES:
                        yield frame(rows)
                        rows, held = [], 0
            yield frame(rows)

    source = docs.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id string, text_hash long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return source.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pack(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` of ``cut_documents`` with sequence_id and offset: where each one lies, without gaps from 0.

    Pieces are numbered and written once. Without their token ids they are dealt at random to groups of bounded size, each packed
    on its own by best-fit decreasing; the ids are joined back by number. Ids of sequences are unique over all groups.
    """
    spark, folder = pieces.sparkSession, scratch_path(pieces.sparkSession, "pieces")
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.parquet(folder)
    written = spark.read.parquet(folder)
    thin = written.drop("ids")
    groups = -(-thin.count() // group_pieces) or 1
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in thin.schema) + ", sequence_id long, offset long"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        held: list[pd.DataFrame] = []

        def lengths() -> Iterator[int]:
            for batch in batches:
                held.append(batch)
                yield from batch.length.tolist()

        places = best_fit(lengths(), window)
        for start in places:
            batch = held.pop()
            rest = [start, *(next(places) for _ in range(len(batch) - 1))]
            yield batch.assign(sequence_id=[first + n for n, _ in rest], offset=[at for _, at in rest])

    dealt = thin.repartition(groups, F.xxhash64("piece")).sortWithinPartitions(F.desc("length"), "piece")
    placed = dealt.mapInPandas(place, schema)
    if "ids" in pieces.columns:
        placed = placed.join(written.select("piece", "ids"), "piece")
    return placed.select(*pieces.columns, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids) of every sequence, for pieces cut with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]  # at most a window's worth
    whole = F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), whole.alias("ids"))
