"""A minimal acyclic automaton over words: equal endings are stored once.

Every arc carries how many words come before those that pass through it. Added up
along a word, these outputs give the word's place in sorted order, and so the
entry of any table kept in that order. The automaton is a handful of flat arrays,
which one file holds and every process of a machine maps into memory together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Arrays = dict[str, np.ndarray]


def build_automaton(words: Sequence[bytes]) -> Arrays:
    """The automaton of distinct words in byte order; arcs are sorted by their state and byte.

    States leave the path of the latest word as soon as no later word can pass
    through them, and an equal state that is already stored takes their place.
    """
    stored: dict[tuple, int] = {}
    path: list[list] = [[False]]  # Each state: whether a word ends here, then its arcs.
    letters, latest = [], b""

    def store_from(depth: int) -> None:
        while len(path) > depth + 1:
            state = tuple(path.pop())
            path[-1].append((letters.pop(), stored.setdefault(state, len(stored))))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, latest, strict=False)) if a != b), min(len(word), len(latest)))
        store_from(shared)
        for letter in word[shared:]:
            letters.append(letter)
            path.append([False])
        path[-1][0] = True
        latest = word
    store_from(0)
    states = [*stored, tuple(path[0])]
    counts, keys, targets, before = [], [], [], []
    for number, (ends, *arcs) in enumerate(states):
        count = int(ends)
        for letter, target in arcs:
            keys.append(number << 8 | letter)
            targets.append(target)
            before.append(count)
            count += counts[target]
        counts.append(count)
    return {"ends": np.array([state[0] for state in states], np.int64), "keys": np.array(keys, np.int64),
            "targets": np.array(targets, np.int64), "before": np.array(before, np.int64)}


def find_words(automaton: Arrays, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The place of each span of bytes among the automaton's words, or -1; all spans advance together."""
    found = np.full(len(starts), -1)
    keys, live = automaton["keys"], np.arange(len(starts))
    state, place, at = np.full(len(starts), len(automaton["ends"]) - 1), np.zeros(len(starts), np.int64), starts
    while len(live):
        done = at == ends[live]
        whole = done & (automaton["ends"][state] == 1)
        found[live[whole]] = place[whole]
        live, state, place, at = live[~done], state[~done], place[~done], at[~done]
        if not len(keys):
            break
        wanted = state << 8 | data[at]
        arc = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = keys[arc] == wanted
        live, arc, at = live[known], arc[known], at[known] + 1
        state, place = automaton["targets"][arc], place[known] + automaton["before"][arc]
    return found


def to_bytes(arrays: Arrays) -> bytes:
    """Arrays of whole numbers as one file: how many there are, their lengths, then the numbers."""
    lengths = np.array([len(arrays), *map(len, arrays.values())], np.int64)
    return np.concatenate([lengths, *arrays.values()]).astype("<i8").tobytes()


def map_file(path: str, names: Sequence[str]) -> Arrays:
    """The arrays of such a file, mapped into memory."""
    with open(path, "rb") as file:
        count = int(np.frombuffer(file.read(8), "<i8")[0])
        lengths = np.frombuffer(file.read(8 * count), "<i8")
    whole = np.memmap(path, "<i8", "r", shape=(1 + count + int(lengths.sum()),))
    return dict(zip(names, np.split(whole[1 + count :], np.cumsum(lengths)[:-1]), strict=True))
