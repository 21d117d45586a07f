"""Values of the parts of texts, worked out once for each distinct part."""

from __future__ import annotations

from collections.abc import Callable

#: Parts remembered by a worker before it starts afresh.
MOST_REMEMBERED = 400_000


class Remembered(dict):
    """Values of parts, worked out for all new ones of a text together."""

    def __init__(self, compute: Callable[[list[str]], list]):
        super().__init__()
        self.compute = compute

    def of(self, parts: list[str]) -> list:
        new = [part for part in set(parts) if part not in self]
        if new:
            if len(self) + len(new) > MOST_REMEMBERED:
                self.clear()
                new = list(set(parts))
            self.update(zip(new, self.compute(new)))
        return list(map(self.__getitem__, parts))
