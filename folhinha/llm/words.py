"""Words and their 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import xxhash

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Latin-1 signs but the letter µ, general punctuation, and CJK and full-width punctuation.
_WIDE_PUNCTUATION = re.compile(
    r"[\x80-\xb4\xb6-\xbf\u2000-\u206f\u3000-\u303f\uff01-\uff0f]"
)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def whitespace_tokens(text: str) -> list[bytes]:
    """The matches of ``WORD_PATTERN`` in UTF-8, with A to Z in lower case."""
    return text.encode().lower().split()


def normalized_tokens(text: str) -> list[bytes]:
    """The words in UTF-8, without case and punctuation."""
    folded = text.casefold()
    if not folded.isascii():
        folded = _WIDE_PUNCTUATION.sub(" ", folded)
    return folded.encode().translate(_PUNCTUATION_TO_SPACE).split()


def normalized_token_spans(text: str) -> list[tuple[int, int]]:
    """Where each of ``bare_words`` starts and ends, in code points."""
    spaced = (
        _WIDE_PUNCTUATION.sub(" ", text)
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .decode()
    )
    return [word.span() for word in re.finditer("[^ ]+", spaced)]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash per ordered pair of hashes. The constants are those of the SplitMix64 mixer."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words; none if there are fewer words."""
    count = max(len(hashes) - length + 1, 0)
    shingles = hashes[:count]
    for offset in range(1, length):
        shingles = hash_pairs(shingles, hashes[offset : offset + count])
    return shingles
