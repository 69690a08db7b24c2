"""Sequence packing of documents with known lengths into context windows of several sizes."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a document, beginning at token offset ``start``."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = Piece(self.length - length, self.document, self.start + length)
        return self._replace(length=length), remainder


class TieredPool:
    """A buffer of pieces to pack, bucketed into tiers by the smallest context size they fit."""

    def __init__(self, context_sizes: Sequence[int]):
        self._sizes = sorted(context_sizes)
        self._tiers: list[list[Piece]] = [[] for _ in context_sizes]
        self.n_tokens = 0

    def add(self, document: int, length: int) -> None:
        """Buffer a document, splitting it into pieces of the largest context size if needed."""
        max_size = self._sizes[-1]
        for start in range(0, length, max_size):
            self._route(Piece(min(max_size, length - start), document, start))

    def windows(
        self, max_buffered_tokens: int = 0
    ) -> Iterator[tuple[int, list[Piece]]]:
        """Pack windows, largest tier first, until at most ``max_buffered_tokens`` tokens remain.

        Yields each window's size and pieces. Only a window that empties the pool can be underfilled.
        """
        while self.n_tokens > max_buffered_tokens:
            size = max(size for size, tier in zip(self._sizes, self._tiers) if tier)
            pieces, capacity = [], size
            while capacity and self.n_tokens:
                pieces.append(self._take_whole(capacity) or self._take_head(capacity))
                capacity -= pieces[-1].length
            yield size, pieces

    def _route(self, piece: Piece) -> None:
        insort(self._tiers[bisect_left(self._sizes, piece.length)], piece)
        self.n_tokens += piece.length

    def _take(self, tier: list[Piece], index: int) -> Piece:
        self.n_tokens -= tier[index].length
        return tier.pop(index)

    def _take_whole(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits, if any, trying the window's tier before smaller ones."""
        for tier in reversed(self._tiers):
            if tier and tier[0].length <= capacity:
                return self._take(
                    tier, bisect_right(tier, capacity, key=attrgetter("length")) - 1
                )
        return None

    def _take_head(self, capacity: int) -> Piece:
        """Split the first ``capacity`` tokens off the shortest piece when no whole piece fits."""
        head, remainder = self._take(next(filter(None, self._tiers)), 0).cut(capacity)
        self._route(remainder)
        return head
