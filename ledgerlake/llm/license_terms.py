"""Licences: how they are named in notices and tags, how far they restrict use, and expressions.

A licence expression combines identifiers with ``AND``, ``OR`` and ``WITH``, as in
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Label: restriction from 0 (none) to 1 (no use without consent), beginnings of its
# identifiers, and notice phrases as lower-case words.
LICENSES = {
    "agpl": (0.9, ("agpl",), ("affero general public license",)),
    "apache": (0.1, ("apache",), ("apache license",)),
    "bsd": (0.1, ("bsd", "0bsd"), ("bsd license",
                                   "redistribution and use in source and binary forms")),
    "cc-by": (0.2, ("cc-by-1", "cc-by-2", "cc-by-3", "cc-by-4"),
              ("cc by 2 0", "cc by 3 0", "cc by 4 0", "creative commons attribution 3 0",
               "creative commons attribution 4 0")),
    "cc-by-nc": (0.9, ("cc-by-nc",), ("cc by nc", "creative commons attribution noncommercial",
                                      "creative commons attribution non commercial")),
    "cc-by-nd": (0.9, ("cc-by-nd",), ("cc by nd", "creative commons attribution noderivatives",
                                      "creative commons attribution no derivatives")),
    "cc-by-sa": (0.6, ("cc-by-sa",), ("cc by sa", "creative commons attribution sharealike",
                                      "creative commons attribution share alike")),
    "cc0": (0.0, ("cc0", "unlicense"), ("cc0", "dedicated to the public domain",
                                       "released into the public domain")),
    "gpl": (0.8, ("gpl",), ("general public license",)),
    "isc": (0.1, ("isc",), ("isc license",)),
    "lgpl": (0.5, ("lgpl",), ("lesser general public license", "library general public license")),
    "mit": (0.1, ("mit",), ("mit license", "permission is hereby granted free of charge")),
    "mpl": (0.4, ("mpl",), ("mozilla public license",)),
    "reserved": (1.0, (), ("all rights reserved",)),
}
# Words after which the rest of the line is a licence expression.
TAGS = ("spdx license identifier", "license expression")

UNKNOWN_RESTRICTION = 1.0
# An exception (WITH) lifts part of a licence's conditions.
EXCEPTION_FACTOR = 0.5
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(r"[A-Za-z0-9][A-Za-z0-9.+:_-]*|[()]")


@dataclass(frozen=True)
class Terms:
    """What a licence expression names, and how far it restricts use."""

    labels: frozenset[str]
    restriction: float


def identify(identifier: str) -> Terms:
    """The licence of one identifier; one that is not known keeps its own name in lower case."""
    name = identifier.lower()
    for label, (restriction, beginnings, _) in LICENSES.items():
        if name.startswith(beginnings):
            return Terms(frozenset([label]), restriction)
    return Terms(frozenset([name.rstrip(".:")]), UNKNOWN_RESTRICTION)


def _combine(operator: str, left: Terms, right: Terms) -> Terms:
    """Both licences bind (AND), the user may choose (OR), or an exception applies (WITH)."""
    if operator == "WITH":
        return Terms(left.labels, left.restriction * EXCEPTION_FACTOR)
    pick = max if operator == "AND" else min
    return Terms(left.labels | right.labels, pick(left.restriction, right.restriction))


def evaluate(text: str) -> tuple[str, Terms] | None:
    """The licence expression that ``text`` begins with, and its terms; None if there is none.

    Operators and operands are kept on two stacks, and an operator is applied as soon
    as a weaker one, a closing bracket or the end follows. Reading stops at the first
    word that cannot continue the expression. One with a bracket left open or an
    operand missing is read as far as it goes.
    """
    operands: list[Terms] = []
    operators: list[str] = []
    end, wants_operand = 0, True

    def apply_down_to(least: int) -> None:
        while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= least:
            right, left = operands.pop(), operands.pop()
            operands.append(_combine(operators.pop(), left, right))

    for token in _TOKEN.finditer(text):
        word, operator = token[0], token[0].upper()
        if wants_operand:
            if word == "(":
                operators.append(word)
                continue
            if operator in _PRECEDENCE or word == ")":
                break
            operands.append(identify(word))
            wants_operand, end = False, token.end()
        elif word == ")" and "(" in operators:
            apply_down_to(0)
            operators.pop()
            end = token.end()
        elif operator in _PRECEDENCE:
            apply_down_to(_PRECEDENCE[operator])
            operators.append(operator)
            wants_operand = True
        else:
            break
    if not operands:
        return None
    while wants_operand and operators:
        if operators.pop() != "(":
            break
    while operators:
        apply_down_to(0)
        if operators:
            operators.pop()
    return text[:end].strip(" :=\"'\t"), operands[-1]
