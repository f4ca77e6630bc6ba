"""A minimal acyclic transducer from words to token ids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from shelfwise.llm.shared_files import map_array, save_array

_ARRAYS = {"arcs": "int64", "next": "int32", "skip": "int32", "final": "bool", "offsets": "int64", "ids": "int32"}


@dataclass(frozen=True)
class Lexicon:
    """Words that share beginnings share states, and words that share endings do too.

    ``arcs`` holds state * 256 + byte in order, ``next`` where each arc leads
    and ``skip`` how many words come before those behind it. The skips on a
    word's path add up to its rank, which finds its ids: ids[offsets[rank]:offsets[rank + 1]].
    State 0 is the start.
    """

    arcs: np.ndarray
    next: np.ndarray
    skip: np.ndarray
    final: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray

    def save(self, folder: str) -> None:
        for name in _ARRAYS:
            save_array(folder, name, getattr(self, name))

    @classmethod
    def mapped(cls, folder: str) -> Lexicon:
        return cls(**{name: map_array(folder, name, kind) for name, kind in _ARRAYS.items()})

    def ranks(self, words: Sequence[bytes]) -> np.ndarray:
        """The rank of each word, -1 if the lexicon lacks it; all words advance a byte at a time together."""
        rank = np.zeros(len(words), np.int64)
        if not len(self.arcs):
            return rank - 1
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begin, state, live = np.cumsum(lengths) - lengths, np.zeros(len(words), np.int64), np.arange(len(words))
        for step in range(int(lengths.max(initial=0)) + 1):
            done = live[lengths[live] == step]
            rank[done[~self.final[state[done]]]] = -1
            live = live[lengths[live] > step]
            if not len(live):
                break
            key = state[live] * 256 + data[begin[live] + step]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            found = self.arcs[at] == key
            rank[live[~found]] = -1
            live, at = live[found], at[found]
            rank[live] += self.skip[at] + self.final[state[live]]
            state[live] = self.next[at]
        return rank


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> Lexicon:
    """Build the smallest automaton for ``entries`` (distinct words with their ids).

    Words are added in byte order. Once a word leaves a branch, the branch can
    no longer change, and each of its states merges with an equal one if there is any.
    """
    entries = sorted(entries)
    final, arcs = [False], [{}]          # of states still in work, by number
    known: dict[tuple, int] = {}
    path, last = [0], b""

    def settle(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            shape = (final[state], *arcs[state].items())
            arcs[path[-1]][word[len(path) - 1]] = known.setdefault(shape, state)

    for word, _ in entries:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared, last)
        for byte in word[shared:]:
            final.append(False)
            arcs.append({})
            arcs[path[-1]][byte] = len(final) - 1
            path.append(len(final) - 1)
        final[path[-1]] = True
        last = word
    settle(0, last)

    order, number = [0], {0: 0}
    for state in order:
        for target in arcs[state].values():
            if target not in number:
                number[target] = len(order)
                order.append(target)
    words_below = _words_below(0, arcs, final)
    rows = []
    for state in order:
        before = 0
        for byte, target in sorted(arcs[state].items()):
            rows.append((number[state] * 256 + byte, number[target], before))
            before += words_below[target]
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 3)
    sizes = np.array([len(ids) for _, ids in entries], np.int64)
    flat = [i for _, ids in entries for i in ids]
    return Lexicon(table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].astype(np.int32),
                   np.array([final[s] for s in order], bool), np.concatenate([[0], np.cumsum(sizes)]),
                   np.array(flat, np.int32))


def _words_below(start: int, arcs: list[dict], final: list[bool]) -> dict[int, int]:
    """How many words end at or behind each state that can be reached."""
    known: dict[int, int] = {}
    stack = [start]
    while stack:
        top = stack[-1]
        waiting = [t for t in arcs[top].values() if t not in known]
        if waiting:
            stack.extend(waiting)
        else:
            known[top] = final[top] + sum(known[t] for t in arcs[top].values())
            stack.pop()
    return known
