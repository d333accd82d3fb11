"""A bounded memory for values that tasks derive from words."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[word]`` is ``make(word)``, remembered.

    At ``size`` words it moves them aside and starts afresh; a word met again comes back from there.
    At most twice ``size`` words are held.
    """

    def __init__(self, make: Callable, size: int = 300_000):
        super().__init__()
        self.make, self.size, self.aside = make, size, {}

    def __missing__(self, word):
        if len(self) >= self.size:
            self.aside = dict(self)
            self.clear()
        value = self.aside.get(word)
        if value is None:
            value = self.make(word)
        self[word] = value
        return value
