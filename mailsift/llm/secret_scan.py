"""Secrets in texts: a trigram index finds the texts in which a rule may match, and the rule verifies them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.trigrams import trigram_query


class Rule(NamedTuple):
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: Rules whose matches are counted and digested on their own, in the order in which equal starts are listed.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Tokens of common services, and private keys.
MORE_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES
#: Positions that are summed in one go.
BLOCK = 256


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index of the given trigrams: (trigram, text_hash), once for each distinct text that has it."""
    low = F.lower("text")
    found = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.xxhash64("text").alias("text_hash"), F.explode(found).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(text_hash, kinds): the rules with mandatory trigrams that may match in a text. Other rules aren't listed."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    terms = [
        (kind, clause, choice, len(trigrams), len(clauses), trigram)
        for kind, clauses in queries.items()
        for clause, choices in enumerate(clauses)
        for choice, trigrams in enumerate(choices)
        for trigram in trigrams
    ]
    schema = "kind string, clause int, choice int, trigrams int, clauses int, trigram string"
    wanted = F.broadcast(docs.sparkSession.createDataFrame(terms, schema))  # as many rows as the rules have trigrams
    index = postings(docs, sorted({term[-1] for term in terms}))
    held = index.join(wanted, "trigram").groupBy("text_hash", "kind", "clause", "choice", "trigrams", "clauses").count().where("count = trigrams")
    every = held.groupBy("text_hash", "kind", "clauses").agg(F.countDistinct("clause").alias("n")).where("n = clauses")
    return every.groupBy("text_hash").agg(F.collect_set("kind").alias("kinds"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body's own functions use it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running total by ``join`` of an array of integers from 0 up, in blocks, as every step copies what its block has so far."""

    def scan(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))

    def in_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda items: F.aggregate(items, F.lit(0), join))
        return _let(scan(totals, F.lit(0)), lambda before: F.flatten(F.transform(blocks, lambda items, i: F.slice(scan(items, before[i]), 2, BLOCK))))

    cut = lambda v: F.transform(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(v, at, BLOCK))
    return _let(_let(values, cut), in_blocks)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Array of (start, rank, end, kind) of one rule's matches, in code points."""
    sizes = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)

    def located(found: Column) -> Column:
        steps = F.zip_with(F.transform(F.split(text, rule.pattern, -1), F.length), found, lambda between, match: between + F.coalesce(match, F.lit(0)))
        ends = _running(steps, lambda a, b: a + b)  # the last one is the text's own
        return F.arrays_zip(found.alias("found"), (sizes(rule.group) if rule.group else found).alias("checked"), ends.alias("end"))

    def span(part: Column) -> Column:
        start = (part["end"] - part["found"]).alias("start")
        return F.struct(start, F.lit(rank).alias("rank"), part["end"].alias("end"), F.lit(rule.kind).alias("kind"))

    return F.transform(F.filter(_let(sizes(0), located), lambda part: part["checked"] >= rule.least), span)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` (with a ``text``) as a struct ``row``, with ``spans``: array of (start, rank, end, kind).

    Spans are sorted by start, then in the order of the rules; ends are exclusive, positions are code points. A
    NULL or empty text has none. Rows with equal texts share their index entries, so copies cost one lookup each.
    """
    text = F.col("row.text")
    listed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash")).join(candidates(docs, rules), "text_hash", "left")
    found = []
    for rank, rule in enumerate(rules):
        likely = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else text.rlike(rule.pattern)
        found.append(F.when(likely, _spans(text, rule, rank)))
    return listed.select("row", F.array_sort(F.flatten(F.array_compact(F.array(*found)))).alias("spans"))


def written(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; overlapping ones by the first's.

    ``n_chars``, if there is such a column, is the new length.
    """
    text = F.col("row.text")

    def kept_parts(points: Column) -> Column:
        part = lambda start, end: F.decode(F.substring(points, 4 * start + 1, 4 * (end - start)), "UTF-32")

        def join(reached: Column) -> Column:
            before = lambda i: F.when(i > 0, reached[i - 1]).otherwise(0)
            replaced = lambda s, i: F.when(s["start"] >= before(i), F.concat(part(before(i), s["start"]), F.lit("["), s["kind"], F.lit("]"))).otherwise("")
            return F.concat(F.array_join(F.transform("spans", replaced), ""), part(F.element_at(reached, -1), F.length(text)))

        return _let(_running(F.col("spans.end"), lambda a, b: F.greatest(a, b)), join)

    # Four bytes for each code point, so that every part is found at once.
    cleaned = F.when(F.size("spans") > 0, _let(F.encode(text, "UTF-32"), kept_parts)).otherwise(text)
    out = scan(docs, rules).select("row", "spans", cleaned.alias("cleaned"))
    length = F.when(F.size("spans") > 0, F.length("cleaned")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None
    new = {"text": F.col("cleaned"), "n_chars": length}
    return out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
