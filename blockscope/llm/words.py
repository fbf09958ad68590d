"""Words of whole texts, as bytes."""

from __future__ import annotations

from collections.abc import Iterator

#: A-Z become a-z; every other ASCII character but a-z and 0-9 becomes a space.
SPACED = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def word_lists(text: bytes | None, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists that each cover about ``size`` bytes of it.

    A word is a longest run of ASCII letters, digits and characters beyond ASCII; only A-Z are
    lower-cased. Null texts and texts without words give nothing. Memory follows ``size``, not
    the longest text.
    """
    spaced, start = (text or b"").translate(SPACED), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + size)
        end = end if end >= 0 else len(spaced)
        words = spaced[start:end].split()
        if words:
            yield words
        start = end
