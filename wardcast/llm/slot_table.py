"""A minimal perfect hash table of 16-byte keys in flat NumPy arrays."""

from __future__ import annotations

import numpy as np

from wardcast.llm.packed import mix

KEY = np.dtype([("high", np.uint64), ("low", np.uint64)])
_LEVEL = 0x9E3779B97F4A7C15


class SlotTable:
    """Gives every distinct key its own slot, 0 to one less than their number.

    Keys that no other key meets at their place of a level get the next slots;
    those that do meet move on to the next level, which hashes anew. The key of
    each slot is stored, so looking up a key that is not in the table gives -1
    and never the slot of another.
    """

    def __init__(self, keys: np.ndarray):
        rest = np.unique(keys)
        self.keys = np.empty_like(rest)
        self._levels: list[tuple[int, np.ndarray]] = []
        taken = 0
        while len(rest):
            width = 2 * len(rest)
            place = self._place(rest, len(self._levels), width)
            alone = np.bincount(place, minlength=width) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            settled = alone[place]
            self.keys[slots[place[settled]]] = rest[settled]
            self._levels.append((width, slots))
            taken += int(settled.sum())
            rest = rest[~settled]

    @staticmethod
    def _place(keys: np.ndarray, level: int, width: int) -> np.ndarray:
        seeded = mix(keys["high"] + np.uint64((level + 1) * _LEVEL % (1 << 64))) ^ keys["low"]
        return (mix(seeded) % np.uint64(width)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (width, slots) in enumerate(self._levels):
            here = slots[self._place(keys[open_], level, width)]
            found[open_[here >= 0]] = here[here >= 0]
            open_ = open_[here < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        found[~known] = -1
        return found
