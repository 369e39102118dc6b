"""Words of UTF-8 texts, cut at every ASCII character that is neither letter nor digit."""

from __future__ import annotations

# Lower-cases A-Z and blanks every ASCII character but letters and digits; other characters belong to words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words in order, A-Z in lower case; none for null."""
    return (text or b"").translate(WORD_BYTES).split()
