"""Words of UTF-8 text: runs of digits, letters a-z and non-ASCII characters, A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

# A-Z become a-z, and every ASCII byte that is in no word becomes a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
             for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


def tiles(texts: list[bytes | None], words: int, more: int = 0) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """The words of the texts in tiles of about `words` words: whose they are, and the words.

    A longer text is cut, and each part but the last ends with `more` words of the next one.
    """
    owners, parts, size = [], [], 0
    for number, text in enumerate(texts):
        own = plain_words(text)
        for start in range(0, max(len(own), 1), words):
            owners.append(number)
            parts.append(own[start:start + words + more])
            size += len(parts[-1])
            if size >= words:
                yield owners, parts
                owners, parts, size = [], [], 0
    if owners:
        yield owners, parts
