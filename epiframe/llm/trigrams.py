"""Boolean trigram queries that every match of a regular expression satisfies."""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as parser

#: A formula in conjunctive form: each clause lists alternatives, each a set of trigrams
#: that must all occur. An empty formula holds for any text.
Formula = list[list[frozenset[str]]]

#: Literal alternatives that may be spelled out before they are turned into a clause.
SPELLED_OUT = 64


def trigram_query(pattern: str) -> Formula:
    """Lower-case trigrams that a text must hold, in lower case, to match ``pattern``.

    The query is sound for any pattern: parts that it can't spell out demand nothing.
    """
    clauses: list[set[str]] = []
    exact = _walk(parser.parse(pattern), clauses)
    clauses.append(exact)
    formula = []
    for words in clauses:
        options = {frozenset(w[i : i + 3] for i in range(len(w) - 2)) for w in words}
        # An option that demands more than another one adds nothing.
        options = sorted((o for o in options if not any(other < o for other in options)), key=sorted)
        if options and all(options) and options not in formula:
            formula.append(options)
    return formula


def _walk(parts, clauses: list[set[str]]) -> set[str]:
    """The strings that the end of ``parts`` spells out; finished runs go to ``clauses``."""
    exact = {""}
    for kind, value in parts:
        options = _spelled(kind, value)
        if options is None and kind is op.SUBPATTERN:
            clauses.append(exact)
            exact = _walk(value[3], clauses)
        elif options is None or len(exact) * len(options) > SPELLED_OUT:
            clauses.append(exact)
            exact = options or {""}
            if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
                clauses.append(_walk(value[2], clauses))
        else:
            exact = {a + b for a, b in product(exact, options)}
    return exact


def _spelled(kind, value) -> set[str] | None:
    """All lower-case strings a part can match, or None where they are too many."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 1:
        once = _sequence(value[2])
        return once and (once | {""} if value[0] == 0 else once)
    return None


def _sequence(parts) -> set[str] | None:
    strings = {""}
    for kind, value in parts:
        options = _spelled(kind, value)
        if options is None or len(strings) * len(options) > SPELLED_OUT:
            return None
        strings = {a + b for a, b in product(strings, options)}
    return strings
