"""Word statistics that copies of a document cannot inflate."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return (text or "").lower().encode().split()


def neighbours(texts: Iterable[str | None], stem: int = 0) -> dict[bytes, int]:
    """How many different words stand before each word.

    A hundred copies of a document add as much to this count as one of them.
    With ``stem``, the first bytes of longer words are counted as well, so that
    words that differ in their endings count together.
    """
    before = defaultdict(set)
    for text in texts:
        last = b""
        for word in words_of(text):
            before[word].add(last)
            if 0 < stem < len(word):
                before[word[:stem]].add(last)
            last = word
    return {word: len(found) for word, found in before.items()}


def most_varied(counts: dict[bytes, int], limit: int) -> list[bytes]:
    """The words with the most different neighbours, the best last."""
    return sorted(counts, key=lambda w: (counts[w], w))[-limit:]
