"""Pair merging by rank as a transducer that reads a text once, from left to right.

Merging repeatedly replaces the adjacent pair of pieces whose joined piece has
the lowest rank.  A row of pieces is the outcome of merging exactly when every
two neighbours are the outcome for their own characters.  So the last piece of
every prefix can be chosen among the pieces that end there by looking at one
neighbour; how far back a piece can start bounds the lookahead.

A state is the longest end of the text read so far that begins a longer piece,
which covers every piece that is still open.  States are made when a text first
reaches them and are kept in a table, which is emptied when it is full; that
costs time and never changes a result.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

_MAX_TRANSITIONS = 250_000
_MAX_PAIRS = 200_000
#: Characters at the start of a text that are read once for all texts that share them.
_HEAD = 6
_MAX_HEADS = 50_000
_NEVER = float("inf")


def merged(text: str, ranks: Mapping[str, int], below: float = _NEVER) -> list[str]:
    """Pieces of ``text`` by plain merging, lowest rank first, leftmost among equals; stops at rank ``below``."""
    parts: list[str | None] = list(text)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    waiting = [(ranks[p], i, p) for i in range(len(parts) - 1) if (p := text[i : i + 2]) in ranks]
    heapq.heapify(waiting)
    while waiting:
        rank, i, joined = heapq.heappop(waiting)
        if rank >= below:
            break
        j = after[i] if parts[i] is not None else len(parts)
        if j >= len(parts) or parts[i] + parts[j] != joined:
            continue
        parts[i], parts[j], after[i] = joined, None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(parts):
                pair = parts[left] + parts[after[left]]
                if pair in ranks:
                    heapq.heappush(waiting, (ranks[pair], left, pair))
    return [p for p in parts if p is not None]


class MergeTransducer:
    """Turns characters into the pieces that merging by ``ranks`` gives; characters without a rank stand alone."""

    def __init__(self, ranks: Mapping[str, int]):
        self.ranks = ranks
        # Each maps a string to itself, so that all transitions share one copy of it.
        self._open = {start: start for piece in ranks for start in (piece[:n] for n in range(1, len(piece)))}
        self._known = {piece: piece for piece in ranks}
        self._edges: tuple[dict, dict] = ({}, {})
        self._pairs: dict[tuple[str, str], bool] = {}
        self._moves: dict[tuple[str, str], tuple[str, tuple[str, ...]]] = {}
        self._heads: dict[str, tuple[list[str], str]] = {}

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stood at the start (0) or end (1) of ``piece`` while it was merged, and the rank that ended each.

        A piece that merging its own characters never gives has none.
        """
        found = self._edges[side].get(piece)
        if found is None:
            found = [(piece, _NEVER)]
            if len(piece) > 1:
                parts = merged(piece, self.ranks, self.ranks[piece])
                inner = self._edge(parts[-side], side) if len(parts) == 2 else []
                found = [*inner[:-1], (parts[-side], self.ranks[piece]), *found] if inner else []
            self._edges[side][piece] = found
        return found

    def _fits(self, left: str, piece: str) -> bool:
        """Whether no merge across the border of two neighbours comes before those that made them."""
        starts = self._edge(piece, 0)
        if not left or not starts:
            return bool(starts)
        ends, i, j = self._edge(left, 1), 0, 0
        while True:
            (end, end_rank), (start, start_rank) = ends[i], starts[j]
            across = self.ranks.get(end + start, _NEVER)
            if across < end_rank and across <= start_rank:
                return False
            if end_rank <= start_rank:
                if end_rank == _NEVER:
                    return True
                i += 1
            else:
                j += 1

    def _move(self, state: str, char: str) -> tuple[str, tuple[str, ...]]:
        """Next state, and the pieces that may end with ``char``, longest first."""
        if len(self._moves) >= _MAX_TRANSITIONS:
            self._moves.clear()
        read = state + char
        ends = [read[i:] for i in range(len(read))]
        ended = tuple(self._known.get(end, end) for end in ends if end in self._known or end == char)
        move = next((self._open[end] for end in ends if end in self._open), ""), ended
        self._moves[state, char] = move
        return move

    def _read(self, text: str, last: list[str], state: str) -> str:
        """Read on from ``state``: add to ``last`` the last piece of every longer prefix, and return the next state."""
        moves, pairs = self._moves, self._pairs
        for char in text:
            state, ended = moves.get((state, char)) or self._move(state, char)
            for piece in ended:
                pair = last[-len(piece)], piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._fits(*pair)
                if fits:
                    last.append(piece)
                    break
        return state

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text`` in order."""
        if len(self._pairs) >= _MAX_PAIRS:
            self._pairs.clear()
        # Many texts begin alike, and what was read so far does not depend on the rest.
        head = text[:_HEAD]
        known = self._heads.get(head)
        if known is None:
            if len(self._heads) >= _MAX_HEADS:
                self._heads.clear()
            last = [""]
            known = self._heads[head] = last, self._read(head, last, "")
        last = known[0]
        if len(text) > _HEAD:
            last = last.copy()
            self._read(text[_HEAD:], last, known[1])
        out, i = [], len(text)
        while i:
            out.append(last[i])
            i -= len(last[i])
        return out[::-1]
