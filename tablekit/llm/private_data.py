"""Removal of personal data, and of words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Other words can disclose such an entity although they are harmless by form: a
name that the corpus only shows beside one address identifies its owner.  Corpus
co-occurrence measures this.  The pointwise mutual information of a term and an
entity, divided by the information content of the entity, is the share of the
entity that the term reveals.  Terms above a threshold are protected as well, in
every document that holds them.  One or two sightings are too few to tell a name
from a rare word by counts alone, so such a term must also be written as a name.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Share of an entity's information from which a term counts as disclosing it.
DISCLOSURE = 0.9
#: Different surroundings in which a term must stand near an entity, unless it is always written as a name there;
#: copies of a text count once.
SUPPORT = 3
#: Words on either side of an entity that count as near, and the characters searched for them.
NEAR, REACH = 6, 120
#: Bits of the bitmap that finds candidate terms in the corpus.
FILTER_BITS = 1 << 22

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_EDGES = ".,;:!?()[]{}<>\"'*#$%&|"

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; the part before each @ is read backwards, so long texts take linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def personal_data(text: str | None) -> list[Span]:
    """Kind, start and end of all personal data in a text, in the order of ``KINDS``, then by position."""
    if not text:
        return []
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _term(word: str) -> str:
    return word.strip(_EDGES).lower()


def _names(text: str) -> set[str]:
    """The terms of a text that are written as names: capitalised within a sentence, or before a capitalised word."""
    found = set()
    for line in text.split("\n"):
        words = line.split()
        capital = [word.strip(_EDGES)[:1].isupper() for word in words]
        for k, word in enumerate(words):
            title = k > 0 and capital[k - 1] and len(words[k - 1]) <= 4  # titles and initials end in a full stop too
            within = k > 0 and (title or words[k - 1][-1] not in ".!?")
            if capital[k] and (within or any(capital[k + 1 : k + 2])):
                found.add(_term(word))
    return found


def _nearby(text: str, spans: list[Span]) -> Iterator[tuple[str, str, int, bool]]:
    """Entity, term, a hash of the surroundings and whether the term is written as a name there.

    Covers every word near an entity that is no personal data itself.
    """
    starts, ends = [*sorted(a for _, a, _ in spans), len(text)], [0, *sorted(b for _, _, b in spans)]
    for kind, start, end in spans:
        left = text[max(0, start - REACH, ends[bisect_right(ends, start) - 1]) : start]
        right = text[end : min(end + REACH, starts[bisect_left(starts, end)])]
        before, after = left.split()[-NEAR:], right.split()[:NEAR]
        names = _names(left) | _names(f"x{right}")  # the entity itself begins the sentence or line
        around = crc32(" ".join([*before, "", *after]).encode("utf-8", "surrogatepass"))
        entity = text[start:end].lower() if kind == "email" else "".join(_DIGIT.findall(text[start:end]))
        for term in {_term(w) for w in (*before, *after)}:
            if len(term) > 2 and not _DIGIT.search(term):
                yield f"{kind}:{entity}", term, around, term in names


def _term_bits(terms: DataFrame) -> np.ndarray:
    """A bitmap of the hashes of ``term``; at most ``FILTER_BITS / 32`` rows reach the driver."""
    slot = F.pmod(F.crc32(F.col("term").cast("binary")), F.lit(FILTER_BITS))
    cells = terms.select(F.shiftright(slot, 5).alias("cell"), F.expr("shiftleft(1L, cast(crc32(cast(term as binary)) & 31 as int))").alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 32, np.int64)
    bitmap[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return bitmap


def _likely_terms(text: str | None, bitmap: np.ndarray) -> list[str]:
    """The different terms of a text whose bits are set: all that the bitmap was made of, and a few others."""
    terms = [*{_term(w) for w in (text or "").split()}]
    slots = np.fromiter((crc32(t.encode("utf-8", "surrogatepass")) for t in terms), np.int64, len(terms)) % FILTER_BITS
    return [terms[k] for k in np.flatnonzero(bitmap[slots >> 5] >> (slots & 31) & 1)]


def disclosing_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``terms`` of all documents with words that disclose an entity, whether or not they hold it too.

    All counts are taken over all documents.  Candidate terms, and later the
    disclosing ones, are found in the corpus through a bitmap of fixed size and
    then joined exactly.  Documents without an id share one row.
    """
    spark = docs.sparkSession
    # Ids travel as text, because pandas turns whole numbers beside nulls into floats, which round large ids.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *row) for i, text in zip(batch["id"], batch["text"]) if (spans := personal_data(text)) for row in _nearby(text, spans)]
            yield pd.DataFrame(rows, columns=["id", "entity", "term", "around", "named"])

    beside = materialize(texts.mapInPandas(near, "id string, entity string, term string, around long, named boolean"), "beside")
    surroundings = beside.groupBy("entity", "term", "around").agg(F.count("*").alias("n"), F.every("named").alias("named"))
    pairs = surroundings.groupBy("entity", "term").agg(F.count("*").alias("n_around"), F.sum("n").alias("n_both"), F.every("named").alias("named"))
    pairs = pairs.where((F.col("n_around") >= SUPPORT) | F.col("named"))
    pairs = materialize(pairs, "pairs")

    candidates = spark.sparkContext.broadcast(_term_bits(pairs))

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"] if candidates.value.any() else ():
                found.update(_likely_terms(text, candidates.value))
            yield pd.DataFrame(list(found.items()), columns=["term", "n"])

    spread = texts.mapInPandas(occurrences, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_term"))
    holders = beside.select("id", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    total = F.lit(float(max(2, docs.count())))
    information = F.log(total / F.col("n_entity"))
    shown = F.log(F.least("n_both", "n_entity", "n_term") * total / (F.col("n_entity") * F.col("n_term")))
    telling = pairs.join(holders, "entity").join(spread, "term").where((information > 0) & (shown >= DISCLOSURE * information)).select("term").distinct()
    telling = materialize(telling, "telling")
    protected = spark.sparkContext.broadcast(_term_bits(telling))

    def holding(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, term) for i, text in zip(batch["id"], batch["text"]) for term in _likely_terms(text, protected.value)] if protected.value.any() else []
            yield pd.DataFrame(rows, columns=["id", "term"])

    held = texts.mapInPandas(holding, "id string, term string").join(telling, "term")
    return held.groupBy(F.col("id").cast(docs.schema[id_col].dataType).alias("id")).agg(F.sort_array(F.collect_set("term")).alias("terms"))


def all_spans(text: str | None, terms) -> list[Span]:
    """Personal data of a text, followed by every occurrence of its disclosing ``terms`` outside of it."""
    spans = personal_data(text)
    if terms is None or not len(terms):
        return spans
    wanted, starts, ends = set(terms), sorted(a for _, a, _ in spans), sorted(b for _, _, b in spans)
    for word in re.finditer(r"\S+", text):
        if _term(word[0]) in wanted:
            start = word.start() + len(word[0]) - len(word[0].lstrip(_EDGES))
            end = word.end() - (len(word[0]) - len(word[0].rstrip(_EDGES)))
            if bisect_left(starts, end) == bisect_right(ends, start):  # every span that begins before the word's end is over
                spans.append(("term", start, end))
    return spans


def sanitised(text: str | None, terms) -> str | None:
    """A text whose personal data is generalised to its kind and whose disclosing terms are removed."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in all_spans(text, terms)):
        if end > at:
            parts += [text[at : max(at, start)], "" if kind == "term" or start < at else f"[{kind.upper()}]"]
            at = end
    return "".join([*parts, text[at:]])


def with_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, and in ``disclosing`` the terms to protect (null if none)."""
    terms = disclosing_terms(docs, id_col, text_col).select(F.col("id").alias("disclosing_id"), F.col("terms").alias("disclosing"))
    return docs.join(terms, docs[id_col].eqNullSafe(F.col("disclosing_id")), "left").drop("disclosing_id")


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with sanitised texts; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([sanitised(t, k) for t, k in zip(texts, terms)], dtype=object)

    marked = with_terms(docs, id_col, text_col)
    return marked.select(*[clean(text_col, "disclosing").alias(c) if c == text_col else F.col(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, how much of each kind, and which words disclose it."""

    def written(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def summary(texts: pd.Series, terms: pd.Series) -> pd.DataFrame:
        rows = []
        for text, protected in zip(texts, terms):
            spans = all_spans(text, protected)
            base = [s for s in spans if s[0] in KINDS]
            rows.append((*(sum(s[0] == kind for s in base) for kind in KINDS), hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_terms(docs).select("doc_id", summary("text", "disclosing").alias("found")).select("doc_id", "found.*")
