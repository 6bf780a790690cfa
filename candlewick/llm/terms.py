"""Terms of whole texts: runs of letters, and of digits where wanted, with ASCII letters in lower case."""

from __future__ import annotations

from collections.abc import Iterator

from candlewick.llm.simhash import word_pieces


def _table(digits: bool) -> bytes:
    """Maps UTF-8 bytes: those that separate terms to spaces, A-Z to a-z, the rest to themselves."""
    keep = lambda b: b >= 0x80 or chr(b).isalpha() or (digits and chr(b).isdigit())
    return bytes(b if keep(b) else 32 for b in range(256)).lower()


WORDS_ONLY, WITH_DIGITS = _table(False), _table(True)


def term_pieces(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a piece of the text at a time, so that long texts need little memory."""
    return word_pieces((text or b"").translate(table))
