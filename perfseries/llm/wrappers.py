"""Page wrappers: what the pages of a host have in common, inferred by aligning them.

A wrapper is a regular expression without alternatives. It is a tree of elements
whose texts are either constant, the same on every page aligned so far, or slots.
Where two pages differ, the mismatch is resolved in one of three ways: texts that
differ become a slot; a run of equal elements of different length becomes a
repeated group; anything else that only one side has is optional.

Wrappers merge with each other as they do with pages, so they are inferred in
any number of tasks.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import groupby

#: A text that varies.
SLOT = -1
NAME, PAGES, TEXT, KEY, PARTS = range(5)


def leaf(text: int, key: int | None) -> list:
    """A text. `key` is what a caller wants to know about it if it stays constant."""
    return ["", 1, text, key, []]


def element(name: str) -> list:
    return [name, 1, None, None, []]


def _first_text(part: list) -> int:
    while part[PARTS]:
        part = part[PARTS][0]
    return part[TEXT]


def merge(one: list, other: list, repeated: bool = False) -> None:
    """Take `other` into `one`, both being texts or elements of one name.

    Parts of a repeated group stand on the same pages, which count once.
    """
    one[PAGES] = max(one[PAGES], other[PAGES]) if repeated else one[PAGES] + other[PAGES]
    if one[TEXT] != other[TEXT]:
        one[TEXT] = SLOT
    if one[PARTS] or other[PARTS]:
        one[PARTS] = _align(one[PARTS], other[PARTS], repeated)


def _align(one: list[list], other: list[list], repeated: bool) -> list[list]:
    if [p[NAME] for p in one] == [p[NAME] for p in other]:
        for a, b in zip(one, other):
            merge(a, b, repeated)
        return one
    one, other = ([(name, list(run)) for name, run in groupby(parts, lambda p: p[NAME])] for parts in (one, other))
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, [r[0] for r in one], [r[0] for r in other], False).get_opcodes():
        if kind == "equal":
            for (_, x), (_, y) in zip(one[a:b], other[c:d]):
                out += _align_run(x, y, repeated)
        else:
            out += [p for _, run in one[a:b] + other[c:d] for p in run]  # optional
    return out


def _align_run(one: list[list], other: list[list], repeated: bool) -> list[list]:
    """Elements of one name in a row: pairs with the same first text at both ends, and a group of what is between."""
    head, tail = [], []
    if len(one) != len(other):
        while one and other and _first_text(one[0]) == _first_text(other[0]) != SLOT:
            merge(one[0], other.pop(0), repeated)
            head.append(one.pop(0))
        while one and other and _first_text(one[-1]) == _first_text(other[-1]) != SLOT:
            merge(one[-1], other.pop(), repeated)
            tail.insert(0, one.pop())
    if len(one) == len(other):
        for a, b in zip(one, other):
            merge(a, b, repeated)
        return head + one + tail
    for run in (one, other):
        for extra in run[1:]:
            merge(run[0], extra, True)
        del run[1:]
    if one and other:
        merge(one[0], other[0], repeated)
    return head + (one or other) + tail


def constants(wrapper: list, least: int) -> list[int]:
    """Keys of the constant texts on `least` pages or more; none if nothing varies, as all pages are then one."""
    keys, varies, todo = set(), False, [wrapper]
    while todo:
        part = todo.pop()
        todo += part[PARTS]
        varies |= part[TEXT] == SLOT
        if part[TEXT] not in (None, SLOT) and part[KEY] is not None and part[PAGES] >= least:
            keys.add(part[KEY])
    return sorted(keys) if varies else []
