"""Word splitting on UTF-8 bytes, shared by the operators that run inside tasks.

Every byte of a non-ASCII character is above 0x7F, so rules that name only
ASCII separators can work on the encoded text without decoding it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; none for null."""
    return text.encode("utf-8", "replace").translate(LOWER).split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
