"""Results remembered by key, within a bounded number of entries."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Looks up ``make(key)``, computed once for keys in use; after ``most`` new keys the unused ones go."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value
