"""Terms of texts: runs of letters, or of letters and digits, in lower case.

Any character beyond ASCII counts as a letter; only A-Z change their case. Both
rules hold for UTF-8 bytes as they do for characters, so texts stay bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

WORDS_AND_NUMBERS = re.compile(rb"[0-9a-z\x80-\xff]+")
WORDS = re.compile(rb"[a-z\x80-\xff]+")
_SLICE = 1 << 22


def term_lists(text: bytes, kind: re.Pattern[bytes]) -> Iterator[list[bytes]]:
    """The terms of a text in order, a few megabytes of text at a time."""
    start = 0
    while start < len(text):
        end = min(start + _SLICE, len(text))
        while end < len(text) and kind.match(text[end:end + 1].lower()):
            end += 1
        yield kind.findall(text[start:end].lower())
        start = end
