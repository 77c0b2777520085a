"""Packing of token sequences by a configuration linear program.

Documents are encoded and cut into pieces of at most ``CAPACITY`` tokens.  A
configuration says how many pieces of each length fill one sequence.  Only the
histogram of lengths is needed to choose how often to use each configuration:
multiplicative weights price the lengths, a knapsack over the prices finds the
best configuration, and weights of lengths it serves fall.  The solution is
rounded down to whole sequences, and the few pieces left over go where they fit
best.  As the histogram has at most ``CAPACITY`` entries, this plan is small for
any corpus; every piece finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.tokens import SPLIT_PATTERN
from tablekit.session import materialize

#: Tokens in a sequence, and the id that ends a document.
CAPACITY, END = 2048, 0
#: Rounds of multiplicative weights, configurations found in each, and the step of the weights.
ROUNDS, PROBES, STEP = 40, 64, 0.1
#: Shares of the program's solution that are rounded down and used before the rest is placed.
SHARES = (0.95, 0.8, 0.5, 0.0)


def best_values(values: np.ndarray) -> np.ndarray:
    """Greatest total value of pieces that fit into each number of tokens; ``values`` is by length."""
    capacity = len(values) - 1
    best, backwards = np.zeros(capacity + 1, np.float32), np.ascontiguousarray(values[::-1], np.float32)
    gains = np.empty(capacity, np.float32)
    for room in range(1, capacity + 1):
        np.add(best[:room], backwards[capacity - room : capacity], out=gains[:room])
        best[room] = max(best[room - 1], gains[:room].max())
    return best


def configuration(values: np.ndarray, best: np.ndarray, first: int) -> np.ndarray:
    """How many pieces of each length go with one of length ``first`` for the greatest value."""
    chosen, room = np.zeros(len(values), np.int64), len(values) - 1 - first
    chosen[first] = 1
    while room > 0 and best[room] > 0:
        gains = best[:room] + values[room:0:-1]
        left = int(gains.argmax())
        if gains[left] < best[room]:
            room -= 1
        else:
            chosen[room - left] += 1
            room = left
    return chosen


def solution(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, float]]:
    """Configurations, and how often to use each, that together serve the histogram in its proportions.

    Each round finds the best configurations around lengths spread over the
    histogram.  Lengths that these serve less than their share become dearer.  The
    average of all rounds solves the program, more closely the more there are.
    """
    capacity = len(counts) - 1
    size = np.arange(capacity + 1) / capacity
    weights, found = np.ones(capacity + 1), Counter()
    share, reached = counts / max(1, counts.sum()), np.cumsum(counts) / max(1, counts.sum())
    for turn in range(rounds):
        value = np.where(counts > 0, size * weights, 0).astype(np.float32)
        best, served = best_values(value), np.zeros(capacity + 1)
        for at in (np.arange(PROBES) + (turn + 0.5) / rounds) / PROBES:
            chosen = configuration(value, best, int(np.searchsorted(reached, at)))
            found[chosen.tobytes()] += 1
            served += chosen
        load = served / served.sum()
        weights *= np.exp(STEP * (share - load) / np.maximum(share, load).clip(1e-12))
        weights /= weights[counts > 0].mean()
    chosen = [np.frombuffer(key, np.int64) for key in found]
    scale = counts.sum() / sum(int(c.sum()) * n for c, n in zip(chosen, found.values()))
    return sorted(((c, n * scale) for c, n in zip(chosen, found.values())), key=lambda pair: -pair[1])


class Sequences:
    """Places given out so far: rows of the plan, and open sequences by the room left in them."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left, self.used = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
        self.rows, self.number = [], 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # room: first sequence and number of sequences

    def put(self, length: int, per: int, sequence: int, times: int, room: int) -> None:
        """Put ``per`` pieces of a length into each of ``times`` sequences that have ``room``."""
        self.rows.append((length, int(self.used[length]), per, sequence, self.capacity - room))
        self.used[length] += per * times
        self.left[length] -= per * times

    def use(self, chosen: np.ndarray, times: int) -> None:
        """Fill new sequences with a configuration."""
        room = self.capacity
        for length in np.flatnonzero(chosen)[::-1].tolist():
            self.put(length, int(chosen[length]), self.number, times, room)
            room -= int(chosen[length]) * length
        self.open.setdefault(room, []).append((self.number, times))
        self.number += times

    def best_fit(self) -> None:
        """Put the remaining pieces, the longest first, where they leave least room."""
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while self.left[length]:
                room = min((room for room in self.open if room >= length), default=self.capacity)
                per = min(room // length, int(self.left[length]))
                wanted = int(self.left[length]) // per
                if room in self.open:
                    first, times = self.open[room].pop()
                    if times > wanted:
                        self.open[room].append((first + wanted, times - wanted))
                    if not self.open[room]:
                        del self.open[room]
                    times = min(times, wanted)
                else:
                    first, times = self.number, wanted
                    self.number += wanted
                self.put(length, per, first, times, room)
                self.open.setdefault(room - per * length, []).append((first, times))


def plan(counts: np.ndarray) -> pd.DataFrame:
    """Where the pieces of each length go, in whole numbers.

    The program's solution is rounded down to whole sequences, and what it leaves over is put
    where it fits best.  Of several shares of the solution that are used before, the one that
    needs fewest sequences counts; the last share is nothing, so the plan never needs
    more than best-fit decreasing.

    A row places the pieces of ``length`` with ranks from ``first`` on, ``per``
    of them in each sequence from number ``sequence`` on, beginning at ``offset``.
    """
    answer, best = solution(counts) if counts.any() else [], None
    for share in SHARES:
        tried = Sequences(counts)
        for chosen, often in answer:
            lengths = np.flatnonzero(chosen)
            times = min(int(often * share), int((tried.left[lengths] // chosen[lengths]).min()))
            if times:
                tried.use(chosen, times)
        tried.best_fit()
        if best is None or tried.number < best.number:
            best = tried
    table = pd.DataFrame(best.rows, columns=["length", "first", "per", "sequence", "offset"], dtype=np.int64)
    return table.sort_values(["length", "first"], ignore_index=True)


def encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary and special tokens of a byte-level BPE ``tokenizer.json``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    # Byte-level vocabularies write each byte as one visible character: printable Latin-1 as itself, the rest from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(tokenizer_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


_ENCODERS: dict[str, tiktoken.Encoding] = {}


def pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Encode every text, end it with id ``END``, and cut it into pieces of at most ``capacity`` tokens.

    Only the first piece of a longer document may be shorter.  ``part`` and
    ``nth`` number the pieces of one length within the task that made them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_file not in _ENCODERS:
            _ENCODERS[tokenizer_file] = encoder(tokenizer_file)
        encode = _ENCODERS[tokenizer_file].encode
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = np.array([*encode(text or "", allowed_special="all"), END], "<u4")
                start, end, piece = 0, len(ids) % capacity or capacity, 0
                while start < len(ids):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end]), part, seen[length]))
                    seen[length] += 1
                    start, end, piece = end, end + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    # Ids travel as text, because pandas turns whole numbers beside nulls into floats, which round large ids.
    found = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, "id string, piece int, start long, length long, ids_crc32 long, part int, nth long"
    )
    return found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of every document a sequence and an offset in it.

    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.  A null text
    is an empty document of one token.
    """
    cut = materialize(pieces(docs, tokenizer_file, id_col, text_col, capacity), "pieces")
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = sizes.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy(np.int64)] = histogram["n"].to_numpy(np.int64)
    table = plan(counts)
    lengths, firsts, per, sequences, offsets = (table[c].to_numpy() for c in table.columns)
    begins = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        row = np.empty(len(length), np.int64)
        for one in np.unique(length):
            mine, a, b = length == one, begins[one], begins[one + 1]
            row[mine] = a + np.searchsorted(firsts[a:b], rank[mine], side="right") - 1
        nth = rank - firsts[row]
        return pd.DataFrame({"sequence_id": sequences[row] + nth // per[row], "offset": offsets[row] + nth % per[row] * length})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("base"))
    placed = cut.join(bases, ["length", "part"]).withColumn("place", place("length", F.col("base") + F.col("nth")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of ``CAPACITY`` tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and must be readable by the
    executors; it defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)
