"""Splitting text into words at the speed of byte translation."""

from __future__ import annotations

# Lower-cases A-Z and blanks every other ASCII character but digits and letters: what is left
# between the blanks are the words. Bytes keep their places.
BLANKED = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32
    for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text: runs of ASCII letters and digits and non-ASCII characters."""
    return (text or "").encode().translate(BLANKED).split()
