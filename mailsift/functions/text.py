"""Column expressions for mail text: decoding, header stripping and the three tokenisers.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header block ends on the line holding this case-sensitive marker.
HEADER_MARKER = "X-FileName"

# Word-count splitter: a line break (CRLF, LF or CR), a tab or a space.
WORD_SEPARATORS = r"\r\n|[\r\n\t ]"
# One line break at the very end of the text (\z, since $ also matches before a final break).
TRAILING_BREAK = r"(\r\n|\n|\r)\z"
# Whitespace splitter: runs of anything but space, tab, CR, LF, form feed and vertical tab.
WHITESPACE_WORD = r"[^ \t\r\n\f\x0B]+"
# Feature tokeniser delimiters: space, tab, CR, LF and . , ; : ' " ( ) ? !
FEATURE_TOKEN = r"""[^ \t\r\n.,;:'"()?!]+"""
FEATURE_DELIMITERS = b""" \t\r\n.,;:'"()?!"""
# Line splitter for read_lines.
LINE_BREAK = r"\r\n|\n|\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content: Column | str) -> Column:
    """Bytes as UTF-8 text, each ill-formed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def is_valid_utf8(content: Column | str) -> Column:
    """Whether the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(_col(content).cast("string"))


def strip_headers(text: Column | str, marker: str = HEADER_MARKER) -> Column:
    """Text after the first line feed at or after the first marker.

    Without a marker the search starts at the beginning, so the first line goes;
    without a line feed there, the whole text is kept.
    """
    t = _col(text)
    start = F.greatest(F.instr(t, marker), F.lit(1))
    lf = F.call_function("locate", F.lit("\n"), t, start)
    return F.when(lf == 0, t).otherwise(t.substr(lf + 1, F.greatest(F.length(t) - lf, F.lit(0))))


def split_words(body: Column | str) -> Column:
    """Words of the word-count job: one trailing break removed, then a split at every
    CRLF, LF, CR, tab or space; empty words are kept and an empty body has none."""
    b = _col(body)
    trimmed = F.regexp_replace(b, TRAILING_BREAK, "")
    return F.when(F.length(b) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WORD_SEPARATORS, -1)
    )


def split_whitespace(body: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; never an empty word."""
    return F.regexp_extract_all(_col(body), F.lit(WHITESPACE_WORD), F.lit(0))


def tokenize(body: Column | str) -> Column:
    """Lower-cased feature tokens, split at the feature delimiters, empties dropped."""
    return F.regexp_extract_all(F.lower(_col(body)), F.lit(FEATURE_TOKEN), F.lit(0))


def remove_stopwords(tokens: Column | str, stop_words: list[str]) -> Column:
    """Tokens that are not in the given stop list, order and repeats kept."""
    if not stop_words:
        return _col(tokens)
    stops = sorted(set(stop_words))
    return F.filter(_col(tokens), lambda t: ~t.isin(stops))  # a long list becomes a hash set


def split_lines(text: Column | str) -> Column:
    """Lines split at CRLF, LF or CR; a final break adds no line and empty text has none."""
    t = _col(text)
    trimmed = F.regexp_replace(t, TRAILING_BREAK, "")
    return F.when(F.length(t) == 0, F.array().cast("array<string>")).otherwise(F.split(trimmed, LINE_BREAK, -1))


def first_segment(path: Column | str) -> Column:
    """First segment of a root-relative path: the mailbox folder."""
    return F.substring_index(_col(path), "/", 1)


def has_hidden_segment(path: Column | str) -> Column:
    """Whether any path segment starts with '_' or '.', which plain scans skip."""
    return F.exists(F.split(_col(path), "/"), lambda s: s.startswith("_") | s.startswith("."))


def utc(timestamp: str) -> Column:
    """A timestamp whose calendar fields are those of UTC, whatever the session's time zone."""
    return F.to_utc_timestamp(timestamp, F.current_timezone())
