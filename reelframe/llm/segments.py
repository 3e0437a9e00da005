"""Cutting texts of any length into pieces that fit in memory when taken apart."""

from __future__ import annotations

import re
from collections.abc import Iterator

SEGMENT_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_CONTINUATION = bytes(range(0x80, 0xC0))


def characters(text: bytes) -> int:
    """Code points in a UTF-8 text."""
    return len(text.translate(None, _CONTINUATION))


def segments(text: bytes, size: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes that end at ASCII white space,
    so no word is cut; a longer word stays whole."""
    start = 0
    while len(text) - start > size:
        space = _SPACE.search(text, start + size)
        if space is None:
            break
        yield text[start:space.start()]
        start = space.end()
    yield text[start:]
