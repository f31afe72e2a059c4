"""Personal data in text: known forms, plus terms that give their bearer away.

Removing an address hides little if the words around it still point to the same person. How far a term
discloses an entity is estimated from the corpus: with p(e | t) the share of the texts with term t that also
hold entity e, the term's information about the entity, log(p(e | t) / p(e)), is compared with all there is to know,
-log p(e). A term that reaches the threshold share of that is removed, or replaced by what kind of term it is,
wherever it stands in a text that holds the entity.

Only co-occurrence in several different contexts counts as evidence, and copies of a text count as one text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.common import WordHashes, map_batches, mix64, saved, texts_of

KINDS = ("email", "ip", "card", "phone", "term")

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Disclosure:
    """Words looked at on each side of an entity; different contexts needed as evidence; share of the
    entity's information content from which a term discloses it."""

    window: int = 8
    contexts: int = 3
    threshold: float = 0.8


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Starting only where no digit stands before changes no match, but a long run of digits is then read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{4,}")
_HASHES = WordHashes()


def _emails(text: str) -> list[Span]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@domain``, found from the @ so that long words cost no time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def known_forms(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, payment card numbers and phone numbers, by kind and then start."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def _terms(text: str, spans: list[Span]) -> list[re.Match[str]]:
    """The words of a text outside its known forms, in order."""
    found, free = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        found += _TERM.finditer(text, free, start)
        free = max(free, end)
    return [*found, *_TERM.finditer(text, free)]


def _entities(text: str, spans: list[Span]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(text[start:end].lower()) for _, start, end in spans], np.uint64)


def _term_hashes(terms: Iterable[str]) -> np.ndarray:
    return _HASHES.of([t.lower() for t in terms])


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(values.shape, bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _pair_keys(entities: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return mix64(entities ^ mix64(terms))


@dataclass
class Pairs:
    """Hashed (entity, term) pairs to look up in texts; all arrays are sorted."""

    entities: np.ndarray
    terms: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, pairs: DataFrame) -> Pairs:
        """The rows of ``pairs`` (entity, term), which take 16 bytes each on their way."""
        table = pairs.select("entity", "term").toArrow()
        entities, terms = (table.column(c).to_numpy().view(np.uint64) for c in ("entity", "term"))
        return cls(np.unique(entities), np.unique(terms), np.unique(_pair_keys(entities, terms)))

    def within(self, entities: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """For each entity (row) and term (column), whether they are a pair."""
        return _among(_pair_keys(entities[:, None], terms[None, :]), self.keys)


def _table(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    arrays = [np.concatenate(parts) if parts else np.zeros(0, np.uint64) for parts in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in arrays], list(columns))


def _evidence(docs: DataFrame, window: int) -> DataFrame:
    """(entity, term, context) for the terms around each entity."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        out: dict[str, list[np.ndarray]] = {"entity": [], "term": [], "context": []}
        for text in texts_of(rows):
            spans = known_forms(text)
            if not spans:
                continue
            terms = _terms(text, spans)
            starts, hashes = [m.start() for m in terms], _term_hashes(m[0] for m in terms)
            for entity, (_, start, _) in zip(_entities(text, spans), spans):
                at = bisect_left(starts, start)
                around = hashes[max(0, at - window) : at + window]
                out["entity"].append(np.full(len(around), entity))
                out["term"].append(around)
                out["context"].append(np.full(len(around), xxhash.xxh3_64_intdigest(around.tobytes()), np.uint64))
        return _table(out)

    return map_batches(docs.select("text"), batch, "entity long, term long, context long")


def _texts_with(pairs: Pairs, docs: DataFrame) -> DataFrame:
    """(entity, term, texts): how many different texts hold each pair; without a term, the entity; without an
    entity, the term. Each of n copies of a text counts as 1/n."""
    copied = docs.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    copied = saved(copied, "copied-texts")  # its size decides how it is joined
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        wanted: Pairs = shared.value
        counts: Counter[tuple[int | None, int | None]] = Counter()
        for text, copies in zip(texts_of(rows), rows.column("copies").to_pylist()):
            spans, part = known_forms(text), 1 / (copies or 1)
            words = {m[0] for m in _terms(text, spans)} if spans else set(_TERM.findall(text))
            terms = np.unique(_term_hashes(words))
            terms = terms[_among(terms, wanted.terms)]
            entities = np.unique(_entities(text, spans))
            entities = entities[_among(entities, wanted.entities)]
            held = [(None, t) for t in terms.view(np.int64).tolist()]
            if len(entities):
                held += [(e, None) for e in entities.view(np.int64).tolist()]
                e, t = np.nonzero(wanted.within(entities, terms))
                held += zip(entities[e].view(np.int64).tolist(), terms[t].view(np.int64).tolist())
            for pair in held:
                counts[pair] += part
        entity, term = zip(*counts) if counts else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(entity, pa.int64()), pa.array(term, pa.int64()), pa.array(list(counts.values()), pa.float64())],
            ["entity", "term", "texts"],
        )

    rows = docs.join(copied, "text_key", "left").select("text", "copies")
    counted = map_batches(rows, batch, "entity long, term long, texts double")
    return counted.groupBy("entity", "term").agg(F.round(F.sum("texts")).alias("texts"))


def disclosing_pairs(docs: DataFrame, settings: Disclosure = Disclosure()) -> Pairs:
    """The (entity, term) pairs of ``docs`` (text) in which the term discloses the entity."""
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    near = _evidence(docs, settings.window).groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"))
    pairs = Pairs.of(near.where(F.col("contexts") >= settings.contexts))
    if not len(pairs.keys):
        return pairs
    counted = saved(_texts_with(pairs, docs), "texts-with")
    with_term = counted.where("entity is null").select("term", F.col("texts").alias("with_term"))
    with_entity = counted.where("term is null").select("entity", F.col("texts").alias("with_entity"))
    both = counted.where("entity is not null and term is not null")
    total = F.lit(float(max(2, docs.select("text_key").distinct().count())))
    known = F.log(total / F.col("with_entity"))
    disclosed = F.log(F.col("texts") / F.col("with_term")) + known >= F.lit(settings.threshold) * known
    return Pairs.of(both.join(with_term, "term").join(with_entity, "entity").where((known > 0) & disclosed))


def personal_spans(text: str, disclosing: Pairs) -> list[Span]:
    """Known forms by kind and start, then every occurrence of a term that discloses one of them."""
    spans = known_forms(text)
    entities = np.unique(_entities(text, spans))
    entities = entities[_among(entities, disclosing.entities)]
    if not len(entities):
        return spans
    terms = _terms(text, spans)
    distinct, places = np.unique(_term_hashes(m[0] for m in terms), return_inverse=True)
    marked = disclosing.within(entities, distinct).any(axis=0)[places]
    return spans + [("term", *terms[i].span()) for i in np.flatnonzero(marked)]


def find_personal_data(docs: DataFrame, settings: Disclosure = Disclosure()) -> DataFrame:
    """One row (doc_id, text_key, spans) per row of ``docs`` (doc_id, text).

    ``spans`` is an array of (kind, start, end) in code points, the end exclusive: the known forms by kind and start, then
    disclosing terms by start. A missing text counts as empty. ``text_key`` is a hash of the text, which tells rows
    with the same doc_id apart. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(disclosing_pairs(docs, settings))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            [{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(text, shared.value)] for text in texts_of(rows)
        ]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("text_key"), pa.array(found, pa.list_(span))], ["doc_id", "text_key", "spans"]
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    return map_batches(rows, batch, "doc_id long, text_key long, spans array<struct<kind: string, start: long, end: long>>")


def general_term(kind: str, value: str) -> str:
    """What stands in place of a span: its kind, or for a term whether it was a name-like word."""
    if kind != "term":
        return f"<{kind.upper()}>"
    return "<NAME>" if value[:1].isupper() else ""


def sanitise_texts(docs: DataFrame, settings: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with personal data in ``text`` generalised or removed; all rows and columns stay.

    Known forms become their kind in angle brackets, capitalised disclosing terms ``<NAME>``, and others go. Where
    spans overlap, the first one, or the longer of two with one start, stands for both. A missing text stays missing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(disclosing_pairs(docs, settings))

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t and replaced(t, personal_spans(t, shared.value)) for t in rows.column("text").to_pylist()]
        return rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return map_batches(docs, batch, docs.schema)


def replaced(text: str, spans: list[Span]) -> str:
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], general_term(kind, text[start:end])]
        free = max(free, end)
    return "".join([*parts, text[free:]])
