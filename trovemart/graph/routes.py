"""Exact top-1 search, with early termination, for the most frequent city on a set of hunters' routes.

Routes are sorted by city name and scanned to increasing depth, as in the threshold algorithm (Fagin, Lotem and Naor,
2003). Each city seen is looked up in the unread suffixes, so its count is exact. An unseen city can only occur past
the cursor of an unfinished route. The search therefore ends after a few stops when the hunters visit every city.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_FIRST_DEPTH, _GROWTH = 32, 8


class Routes:
    """Sorted hunter-to-city adjacency lists. Hunters and cities are zero-based ids, with city ids in name order."""

    def __init__(self, hunters: np.ndarray, names: np.ndarray, signatures: np.ndarray):
        self.width = int(names.max(initial=0)) + 1
        keys = hunters.astype(np.int64) * self.width + names
        order = np.argsort(keys)
        self.keys = keys[order]
        self.names = names[order]
        self.marks = signatures[order]

    def best_partner(
        self,
        hunters: np.ndarray,
        signatures: np.ndarray,
        bonus: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> tuple[int, int] | None:
        """Return ``(city id, count)`` for the city linked by the most ``hunters`` (lowest id on ties), or None.

        A hunter links to stops whose signature differs from theirs in ``signatures``. ``bonus`` may add 1 per city.
        """
        base_keys = hunters.astype(np.int64) * self.width
        starts = self.keys.searchsorted(base_keys)
        ends = self.keys.searchsorted(base_keys + self.width)
        depth, max_bonus = _FIRST_DEPTH, bonus is not None
        while True:
            cursors = np.minimum(starts + depth, ends)
            has_more, (names, counts) = cursors < ends, self._tally(
                starts, cursors, signatures
            )
            # Skip the random-access lookups when they would cost more than scanning the remaining stops.
            if has_more.sum() * len(names) <= (ends - cursors).sum():
                if has_more.any():
                    counts += self._unread_links(
                        base_keys[has_more],
                        cursors[has_more],
                        signatures[has_more],
                        names,
                    )
                counts += bonus(names) if bonus else 0
                best = (
                    (int(names[counts.argmax()]), int(counts.max()))
                    if len(names)
                    else None
                )
                if (
                    not has_more.any()
                    or best
                    and self._is_unbeatable(*best, cursors[has_more], max_bonus)
                ):
                    return best
            depth *= _GROWTH

    def _tally(
        self, starts: np.ndarray, ends: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        indices = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return np.unique(
            self.names[indices[self.marks[indices] != np.repeat(signatures, sizes)]],
            return_counts=True,
        )

    def _unread_links(
        self,
        base_keys: np.ndarray,
        cursors: np.ndarray,
        signatures: np.ndarray,
        names: np.ndarray,
    ) -> np.ndarray:
        lookup_keys = base_keys[:, None] + names
        idx = np.minimum(self.keys.searchsorted(lookup_keys), len(self.keys) - 1)
        is_link = (
            (self.keys[idx] == lookup_keys)
            & (idx >= cursors[:, None])
            & (self.marks[idx] != signatures[:, None])
        )
        return is_link.sum(axis=0)

    def _is_unbeatable(
        self, city_id: int, count: int, cursors: np.ndarray, max_bonus: int
    ) -> bool:
        """Return True if no unseen city can have a higher count, or an equal count and a lower id."""
        n_before = int((self.names[cursors] < city_id).sum())
        return len(cursors) + max_bonus <= count and (
            not n_before or n_before + max_bonus < count
        )
