"""Phrases against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailsift.llm import collocations
from mailsift.llm.phrase_trie import PhraseTrie


def plain(docs, least, best):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        rows = []
        for p, a in often.items():
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items())
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), a, f[p[:cut]], f[p[cut:]], sizes[lang], score))
        out |= {(lang, rank, phrase.decode(), *rest) for rank, (_, _, phrase, *rest) in enumerate(sorted(rows)[:best], 1)}
    return out


@pytest.mark.parametrize("shard", [500_000, 7])
def test_phrases_match_plain_counts(spark, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD", shard)
    monkeypatch.setattr(collocations, "PLACES", 500)
    rng = random.Random(1)
    words = ["New", "york", "É", "é", "a", "b\x01", "b", "a-b", "CITY", "\x00", "x\x85y"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", " ", ". ", ",", "\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += ["new york city hall " * 20, "once only", "same same same same same same", None, "", " \t\n", "a b " * 900]
    docs = [(i, t, ("en", "fr", None)[i % 3]) for i, t in enumerate(texts)] + [(0, texts[0], "en")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, lang string, n int, word string").repartition(4)
    found = collocations.collocations(table, least=12, best=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == plain(docs, 12, 25)


def test_empty_tables(spark):
    table = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert collocations.collocations(table).count() == collocations.collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3])
def test_trie_finds_every_phrase(length):
    rng = np.random.default_rng(length)
    text = np.minimum(rng.pareto(0.7, 30_000) * 3, 300_000).astype(np.int64)
    windows = np.stack([text[i : len(text) - length + 1 + i] for i in range(length)], 1)
    phrases = rng.permutation(np.unique(windows[(windows > 0).all(1)], axis=0))[::2]
    known = {tuple(p): i for i, p in enumerate(phrases.tolist(), 1)}
    assert PhraseTrie(phrases).find(text).tolist() == [known.get(tuple(w), 0) for w in windows.tolist()]
