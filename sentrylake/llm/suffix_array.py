"""Suffix arrays of many short strings at once, by linear grouping construction.

Baier's grouping algorithm ("Linear-time Suffix Sorting", CPM 2016) has two
phases.  The first groups suffixes by their longest Lyndon prefix, taking groups
from the highest down and moving each member's previous smaller suffix into a
higher group.  The second reads the array from its lowest suffix up and places
the chain of previous smaller suffixes before each one it reads; names are
never recomputed.  Each string is a lane, and one NumPy step advances all lanes.
"""

from __future__ import annotations

import numpy as np


def suffix_arrays(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of ``symbols``, each string's suffixes in ascending order.

    String ``k`` is ``symbols[starts[k]:starts[k + 1]]`` and fills the same range
    of the result.  Each must end in a symbol lower than all its others.
    """
    n = len(symbols)
    if not n:
        return np.empty(0, np.int64)
    base = np.repeat(starts, np.diff(np.append(starts, n)))
    group, previous = _lyndon_groups(symbols.astype(np.int64), starts, base)
    return _emit(group, previous, starts, base)


def _runs(values: np.ndarray) -> np.ndarray:
    """Index of the first element of each run of equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _lyndon_groups(symbols: np.ndarray, starts: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group, previous): each suffix's group, named by its first place, and its previous smaller suffix or -1."""
    n = len(symbols)
    order = np.lexsort((symbols, base))
    first = _runs(base[order] * (int(symbols.max()) + 1) + symbols[order])
    size = np.zeros(n + 1, np.int64)
    size[first] = np.diff(np.append(first, n))
    group, place = np.empty(n, np.int64), np.empty(n, np.int64)
    group[order] = np.repeat(first, size[first])
    place[order] = np.arange(n)
    previous = np.full(n, -1)
    low, end = starts.copy(), np.append(starts[1:], n)  # end: places from here on are done

    while len(end):
        top = group[order[end - 1]]
        counts = end - top
        offsets = np.concatenate(([0], np.cumsum(counts)[:-1]))
        places = np.repeat(top - offsets, counts) + np.arange(counts.sum())
        members, own = order[places], np.repeat(top, counts)

        previous[members] = np.where(members > base[members], members - 1, -1)
        todo, bar = members, own
        while len(todo):
            back = previous[todo]
            higher = (back >= 0) & (group[back] >= bar)
            todo, bar = todo[higher], bar[higher]
            previous[todo] = previous[previous[todo]]

        ahead = np.sort(previous[members])
        ahead = ahead[np.searchsorted(ahead, 0):]
        if len(ahead):
            at = _runs(ahead)
            _split(ahead[at], np.diff(np.append(at, len(ahead))), group, size, order, place)
        end = top
        alive = end > low
        low, end = low[alive], end[alive]
    return group, previous


def _split(moved, pointers, group, size, order, place) -> None:
    """Move suffixes to the end of their groups: a new group per number of pointers, the most last."""
    rank = np.argsort(group[moved] * (int(pointers.max()) + 1) + pointers, kind="stable")
    moved, pointers = moved[rank], pointers[rank]
    old = group[moved]
    at = _runs(old)
    many = np.diff(np.append(at, len(old)))
    left = size[old[at]] - many
    target = np.repeat(old[at] + left - at, many) + np.arange(len(old))

    # Suffixes that stay but hold a target place swap with those that leave one.
    holders = order[target]
    size[old[at]] = left
    group[moved] = -1
    staying = group[holders] >= 0
    leaving = np.flatnonzero(place[moved] < np.repeat(old[at] + left, many))
    order[place[moved[leaving]]] = holders[staying]
    place[holders[staying]] = place[moved[leaving]]
    order[target], place[moved] = moved, target

    at = np.flatnonzero(np.concatenate(([True], (old[1:] != old[:-1]) | (pointers[1:] != pointers[:-1]))))
    many = np.diff(np.append(at, len(old)))
    group[moved] = np.repeat(target[at], many)
    size[target[at]] = many


def _emit(group: np.ndarray, previous: np.ndarray, starts: np.ndarray, base: np.ndarray) -> np.ndarray:
    n = len(group)
    result, done = np.full(n, -1), np.zeros(n, bool)
    free = np.arange(n + 1)  # next free place of each group
    ends = np.append(starts[1:], n)
    result[starts] = ends - 1
    done[ends - 1] = True
    at, low = starts.copy(), starts
    suffix = np.where(ends - 1 > low, ends - 2, -1)
    while len(at):
        placing = suffix >= 0
        placing[placing] = ~done[suffix[placing]]
        now = suffix[placing]
        slot = free[group[now]]
        result[slot], done[now] = now, True
        free[group[now]] += 1
        suffix[placing] = previous[now]
        reading = np.flatnonzero(~placing)
        at[reading] += 1
        more = np.ones(len(at), bool)
        more[reading] = at[reading] < ends[reading]
        reading = reading[more[reading]]
        found = result[at[reading]]
        suffix[reading] = np.where(found > low[reading], found - 1, -1)
        if not more.all():
            at, low, ends, suffix = at[more], low[more], ends[more], suffix[more]
    return result
