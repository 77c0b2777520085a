"""Byte-level BPE encoding and decoding by reduction over a tree of text halves.

Encoding is treated as a monoid: the token ids of two neighbouring texts can be
joined.  A long text is halved until its parts are short, the parts are encoded,
and neighbours are joined by encoding a window around their common border anew.
The window grows until it starts and ends before a single space between two
other characters.  The split pattern always begins a new match there, whatever
stands around it, so tokens outside the window cannot change.  Decoding
concatenates the bytes of the ids up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once at the leaves of the tree.
LEAF = 4096

_CUT = re.compile(r"(?<=\S) (?=\S)")


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.leaf: Callable[[str], list[int]] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.text_of = [str(i) for i in range(len(self.bytes_of))]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text of any length."""
        if len(text) <= LEAF:
            return self.leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        reach = 32
        while True:
            start, end = max(0, middle - reach), min(len(text), middle + reach)
            first = _CUT.search(text, start, middle) if start else None
            last = _CUT.search(text, middle + 1, end) if end < len(text) else None
            if (first or not start) and (last or end == len(text)):
                break
            reach *= 2
        start, end = first.start() if first else 0, last.start() if last else len(text)
        return self._without(left, text[start:middle], -1) + self.leaf(text[start:end]) + self._without(right, text[middle:end], 1)

    def _without(self, ids: list[int], part: str, side: int) -> list[int]:
        """``ids`` without the tokens of ``part``, which is their beginning (side 1) or end (side -1)."""
        left, n = len(part.encode("utf-8")), 0
        while left > 0:
            n += 1
            left -= len(self.bytes_of[ids[n - 1 if side > 0 else -n]])
        return ids[n:] if side > 0 else ids[: len(ids) - n]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of token ids."""
        if len(ids) <= LEAF:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_CODECS: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a rank file, read once in each Python process."""
    if path not in _CODECS:
        _CODECS[path] = Codec(path)
    return _CODECS[path]


def round_trips(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``id_col``, ``n_tokens`` and SHA-256 digests of the decimal ids joined
    by spaces and of the decoded bytes.  A null text counts as empty.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = codec(rank_file), []
        for text in texts:
            ids = bpe.encode(text or "")
            named = " ".join(map(bpe.text_of.__getitem__, ids)).encode()
            rows.append((len(ids), hashlib.sha256(named).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), encode(F.col(text_col)).alias("found")).select(id_col, "found.*")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and must be readable by the
    executors; it defaults to the environment variable ``TOKENIZER_DIR``.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trips(spark.read.parquet(f"{folder}/documents.parquet"), rank_file)
