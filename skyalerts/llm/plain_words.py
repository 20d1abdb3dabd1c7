"""Texts reduced to their words: ASCII letters in lower case, one space between words.

Words are runs of ASCII letters and digits and of all characters beyond ASCII.
Everything works on UTF-8 bytes, in which separators are always single bytes.
"""

from __future__ import annotations

import re

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))
_SPACES = re.compile(b"  +")


def plain_words(text: bytes | None) -> bytes:
    """The words of a UTF-8 text in order, joined by single spaces; empty for null."""
    return _SPACES.sub(b" ", (text or b"").translate(_FOLD)).strip(b" ")
