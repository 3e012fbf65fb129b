"""Boolean trigram queries: what a text must contain for a regular expression to match in it."""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

#: Spellings that are told apart; a longer list of them is treated as unknown text.
MAX_SPELLINGS = 64


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """All of the clauses must hold; a clause holds if all trigrams of one of its alternatives occur.

    Trigrams are in lower case, to be looked up in lower-case text. An empty list means that the pattern has no
    mandatory trigram, so every text may match.
    """
    clauses: list[list[list[str]]] = []
    _walk(_parser.parse(pattern), clauses)
    return clauses


def _walk(parsed, clauses: list) -> None:
    run = {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            clauses.append([sorted({text[i : i + 3] for i in range(len(text) - 2)}) for text in sorted(run)])

    for item in parsed:
        spelled = _spellings([item])
        if spelled and len(run) * len(spelled) <= MAX_SPELLINGS:
            run = {a + b for a, b in product(run, spelled)}
            continue
        close()
        run = {""}
        kind, value = item
        if kind is op.SUBPATTERN:
            _walk(value[3], clauses)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            _walk(value[2], clauses)
    close()


def _spellings(parsed) -> set[str] | None:
    """Every text that the items match, in lower case; None if they are too many or unknown."""
    texts = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            found = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            found = {chr(c).lower() for _, c in value}
        elif kind is op.SUBPATTERN:
            found = _spellings(value[3])
        elif kind is op.BRANCH:
            parts = [_spellings(branch) for branch in value[1]]
            found = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            found = (_spellings(value[2]) or set()) | {""} if _spellings(value[2]) else None
        else:
            found = None
        if not found or len(texts) * len(found) > MAX_SPELLINGS:
            return None
        texts = {a + b for a, b in product(texts, found)}
    return texts
