"""Words of a text inside a task, and hashes of windows of words."""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Characters that part words.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def lower_words(text: str | None) -> list[bytes]:
    """Words in UTF-8, with A-Z (and no other letter) in lower case. bytes.split() parts at exactly WHITE_SPACE."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, in order."""
    if len(words) < width or not width:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * _STEP + hashed[k:len(hashed) - width + 1 + k]
        total ^= total >> np.uint64(29)
    return total * _MIX
