"""Plain-Python statements of the text rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

MARKER = "X-FileName"


def decode(b: bytes) -> str:
    return b.decode("utf-8", "replace")


def strip_headers(t: str) -> str:
    start = max(t.find(MARKER), 0)
    j = t.find("\n", start)
    return t if j < 0 else t[j + 1 :]


def split_words(body: str) -> list[str]:
    if body == "":
        return []
    return re.split(r"\r\n|[\r\n\t ]", re.sub(r"(\r\n|\n|\r)\Z", "", body))


def split_whitespace(body: str) -> list[str]:
    return re.findall(r"[^ \t\r\n\f\x0b]+", body)


def tokenize(body: str) -> list[str]:
    return re.findall(r"""[^ \t\r\n.,;:'"()?!]+""", body.lower())


def split_lines(text: str) -> list[str]:
    if text == "":
        return []
    return re.split(r"\r\n|\n|\r", re.sub(r"(\r\n|\n|\r)\Z", "", text))


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_landings(root: str) -> dict[int, dict]:
    out = {}
    for r in table(root, "mail_files"):
        out.setdefault(r["file_id"], r)
    return out


def current_files(root: str) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for r in table(root, "mail_files"):
        cur = out.get(r["path"])
        if cur is None or (r["landed_at"], r["file_id"]) > (cur["landed_at"], cur["file_id"]):
            out[r["path"]] = r
    return out


def english_stop_words(root: str) -> set[str]:
    return {w.strip().lower() for r in table(root, "stop_words") if r["list_name"] == "english" and (w := r["word"]) is not None}
