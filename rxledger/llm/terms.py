"""Terms of a text inside Python tasks: runs of letters, or of letters and digits."""

from __future__ import annotations


def _table(kept: range | list[int]) -> bytes:
    """For ``bytes.translate``: A-Z turn lower, other ASCII characters outside ``kept`` turn into spaces."""
    return bytes(c if c > 127 or c in kept else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


LETTERS = _table(range(97, 123))
LETTERS_AND_DIGITS = _table([*range(48, 58), *range(97, 123)])


def text_terms(text: str | None, table: bytes) -> list[bytes]:
    """The terms of ``text`` in order, as UTF-8; a null text has none. Characters beyond ASCII count as letters."""
    return text.encode("utf-8").translate(table).split() if text else []
