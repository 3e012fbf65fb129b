"""Document fingerprints of closed syncmers: word sequences chosen by their own content, wherever they stand."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of an anchor. It consists of inner pairs of neighbouring words, one starting at each word but the last.
ANCHOR_WORDS = 5
#: The bits of an anchor's value; its position stands above them.
VALUE = 0xFFFFFFFF


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column, anchor_words: int = ANCHOR_WORDS) -> Column:
    """Array of (position, value) of a text's closed syncmers, in order; positions count words.

    A run of ``anchor_words`` words is an anchor if the pair of neighbouring words in it with the smallest hash is its first or
    its last one. That depends on nothing outside the run, so a passage has the same anchors in every text, and
    equal values tell at which positions two texts match. A text in which no run qualifies is one anchor as a whole; one
    without words has none.
    """
    pairs = anchor_words - 1
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def of_pairs(pair: Column) -> Column:
        def chosen(first: Column, i: Column) -> Column:
            inside = [first, *(F.get(pair, i + k) for k in range(1, pairs))]
            least = F.least(*inside)
            value = F.xxhash64(*inside[::2], *inside[-1:]).bitwiseAND(F.lit(VALUE))
            edge = (i <= F.size(pair) - anchor_words) & ((first == least) | (inside[-1] == least))
            return F.when(edge, F.struct(i.alias("position"), value.alias("value")))

        return F.array_compact(F.transform(pair, chosen))

    def of_words(word: Column) -> Column:
        whole = F.struct(F.lit(0).alias("position"), F.xxhash64(F.array_join(word, " ")).bitwiseAND(F.lit(VALUE)).alias("value"))
        pair = F.transform(word, lambda w, i: F.xxhash64(w, F.get(word, i + 1)))
        return _let(_let(pair, of_pairs), lambda found: F.when((F.size(found) == 0) & (F.size(word) > 0), F.array(whole)).otherwise(found))

    return _let(words, of_words)


def fingerprint(text: Column) -> Column:
    """All anchors of a text in order, each a number: the position in the upper 32 bits, the value in the lower ones."""
    return F.transform(anchors(text), lambda a: F.shiftleft(a["position"].cast("long"), 32).bitwiseOR(a["value"]))


def _places(fingerprint: Column) -> Column:
    """Each anchor's value together with the next one's and the distance to it, wherever in the text they stand."""
    return F.transform(fingerprint, lambda a, i: F.xxhash64(a.bitwiseAND(F.lit(VALUE)), F.get(fingerprint, i + 1) - a))


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors of two texts, from their fingerprints.

    An anchor is common if both texts have it with the same next anchor at the same distance; repeated ones count once.
    0 without common anchors, 1 for equal fingerprints, empty ones included.
    """

    def of_places(places: Column) -> Column:
        common, either = F.size(F.array_intersect(places["a"], places["b"])), F.size(F.array_union(places["a"], places["b"]))
        return F.when(either > 0, common / either).otherwise(1.0)

    return _let(F.struct(_places(a).alias("a"), _places(b).alias("b")), of_places)


def as_text(fingerprint: Column) -> Column:
    """Sixteen hexadecimal digits for each anchor: eight of its position, eight of its value."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda a: F.lpad(F.hex(a), 16, "0")), ""))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` (doc_id, text_hash, ...) with next_<column>: the value of the next row by descending doc_id.

    The last row's next one is the first. NULL ids come last; rows with one id are ordered by text_hash. Rows are
    dealt to ranges of ids with about equal counts, one for each shuffle partition, and the largest id of each
    range also goes to the range above it, as the row that follows there. So no task sees all rows.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    found = rows.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or []
    largest = sorted(set(found))
    cuts = F.array(*map(F.lit, largest)) if largest else F.expr("cast(array() as array<bigint>)")
    bucket = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))))
    place = lambda at, wraps, guest: F.struct(at.alias("range"), F.lit(wraps).alias("wraps"), F.lit(guest).alias("guest"))
    places = [place(bucket, 0, False)]
    if largest:
        places += [F.when(F.col("doc_id").isin(largest[:-1]), place(bucket + 1, 0, True))]
        places += [F.when(F.col("doc_id") == largest[-1], place(F.lit(0), 1, True))]
    else:
        places += [place(F.lit(0), 1, True)]
    dealt = rows.select("*", F.inline(F.array_compact(F.array(*places))))
    order = Window.partitionBy("range").orderBy("wraps", F.desc_nulls_last("doc_id"), F.desc("text_hash"))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select("*", *following).where("not guest").drop("range", "wraps", "guest")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    In the copy, the second half gives way to as many characters from the start of the next document, by
    descending doc_id. Returns doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited and
    near_next (likeness to the next document). NULL texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("text").alias("text_hash"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    out = with_next(rows, ["text"]).select("*", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"))
    # Made anew for the next text: all anchors of a text take more room than the text, and would have to be shuffled with it.
    out = out.withColumns({f"{name}fingerprint": fingerprint(F.col(of)) for name, of in (("", "text"), ("edited_", "edited"), ("next_", "next_text"))})
    near = [likeness(F.col("fingerprint"), F.col(other)).alias(name) for other, name in (("edited_fingerprint", "near_edited"), ("next_fingerprint", "near_next"))]
    return out.select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", *near)
