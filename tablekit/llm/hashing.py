"""Words and hashes of one text, as NumPy arrays: small helpers used inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words separated by ASCII white space (space and U+0009 to U+000D); null has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hashes of all runs of ``size`` words, each put together from two runs of half the size."""
    if size == 1:
        return hashes
    half = size // 2
    part = _rolled(hashes, half)
    runs = part[:-half] * np.uint64(pow(int(_MULTIPLIER), half, 2**64)) + part[half:]
    return runs[:-1] * _MULTIPLIER + hashes[size - 1 :] if size % 2 else runs


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; of the whole sequence if it is shorter."""
    return mixed(_rolled(hashes, min(size, len(hashes)))) if len(hashes) else hashes
