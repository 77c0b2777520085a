"""Document fingerprints by one-permutation MinHash.

The hashes of a text's word shingles are computed once and dealt into bins by
their leading bits; each bin keeps its smallest hash.  An empty bin copies the
bin that comes first in its own fixed random order of bins (optimal
densification), so that sparse texts stay comparable.  Only the low-order bits
of every bin are stored.  Two unrelated bins agree by chance once in
``2**BITS`` times, which :func:`likeness` corrects for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.hashing import mixed, shingle_hashes, split_words, word_hashes

#: Words in a shingle, bins of a fingerprint (a power of two), and bits kept of each bin.
SHINGLE, BINS, BITS = 5, 512, 4

_BORROW = np.random.default_rng(20).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)
#: The bins that come first in each bin's order; all but short texts nearly always fill one of them.
_NEAR = np.argsort(_BORROW, axis=1)[:, :8]
#: Added to each bin's hash, so that bins which hold the same hash still keep independent bits of it.
_OWN = np.random.default_rng(21).integers(0, 2**64, BINS, np.uint64)
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)


def bin_codes(text: str | None) -> np.ndarray:
    """The low-order bits of each bin; an empty array for a text without words."""
    words = split_words(text)
    if not words:
        return np.empty(0, np.uint8)
    hashes = np.sort(shingle_hashes(word_hashes(words), SHINGLE))
    bins = (hashes >> _BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    filled, least = bins[first], np.empty(BINS, np.uint64)
    least[filled] = hashes[first]
    if len(filled) < BINS:
        full = np.zeros(BINS, bool)
        full[filled] = True
        empty = np.flatnonzero(~full)
        usable = full[_NEAR[empty]]
        lenders = _NEAR[empty, usable.argmax(axis=1)]
        far = np.flatnonzero(~usable.any(axis=1))
        lenders[far] = filled[_BORROW[np.ix_(empty[far], filled)].argmin(axis=1)]
        least[empty] = least[lenders]
    return (mixed(least + _OWN) & np.uint64(2**BITS - 1)).astype(np.uint8)


def packed(codes: np.ndarray) -> str:
    """Bin codes as hexadecimal text, two bins to a byte; empty for a text without words."""
    return ((codes[0::2] << BITS) | codes[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1, corrected for chance agreement.

    Two texts without words are alike (1); one such text is unlike any other (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    chance = 2.0**-BITS
    return float(max(0.0, (np.mean(a == b) - chance) / (1 - chance)))


def fingerprint(text_col: str = "text") -> F.Column:
    """Column with the packed fingerprint of each text."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: packed(bin_codes(t)), na_action=None)

    return of(F.col(text_col))


def compared_fingerprints(rows: DataFrame, text_col: str, others: list[str]) -> DataFrame:
    """All columns of ``rows``, the ``fingerprint`` of ``text_col``, and ``<other>_fingerprint`` and
    ``<other>_likeness`` (to ``text_col``) for each other text column.

    Null texts count as empty, and equal texts have equal fingerprints.  A text that
    comes again in the next row is not hashed anew.
    """
    kinds = "fingerprint string" + "".join(f", {name}_fingerprint string, {name}_likeness double" for name in others)

    @F.pandas_udf(kinds)
    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        out, known = [], {}
        for row in texts.itertuples(index=False):
            known = {text: known[text] if text in known else bin_codes(text) for text in row}
            own, *rest = (known[text] for text in row)
            out.append([packed(own), *(value for codes in rest for value in (packed(codes), likeness(own, codes)))])
        return pd.DataFrame(out, columns=[kind.split()[0] for kind in kinds.split(", ")])

    found = rows.withColumn("found", compare(F.struct(text_col, *others)))
    return found.select(*rows.columns, "found.*")
