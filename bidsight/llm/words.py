"""Words of texts as bytes, and results remembered by word."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
#: Lower-cases A-Z and turns every other ASCII character than letters and digits into a space.
FOLD = bytes(b if b in LETTERS else 32 for b in bytes(range(256)).lower())
LONGEST_KEY = 100


def ascii_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class Remembered(dict):
    """Results of ``make`` by key. Those not asked for lately go once there are ``size`` newer ones."""

    def __init__(self, make: Callable[[str], Any], size: int) -> None:
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if len(key) > LONGEST_KEY:
                return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
