"""Language identification by cross-parsing entropy.

For each language, labelled text is turned into a suffix automaton. A document is then
cut greedily into phrases, each the longest string that occurs in that language's text.
Text of the same language needs few, long phrases, so the number of phrases times
log2(length of the labelled text), per byte, estimates the cross entropy between document
and language; the language with the lowest estimate wins.

Text is compared as lower-case UTF-8 with everything but letters folded into single
spaces. The automata are held as tables ``state x byte class``, so that one numpy step
advances thousands of text segments at once.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.common import filter_rows, map_batches, texts_of

#: Bounds of the labelled sample: documents per language, characters of each, and bytes of
#: automaton input over all languages (the tables sent to the tasks grow with the last).
SAMPLE_DOCUMENTS, SAMPLE_CHARS, TOTAL_SAMPLE_BYTES = 80, 600, 160_000
SEGMENT = 512
UNDETERMINED = "und"
#: How far a text's entropy may lie above that of labelled texts, and phrases per byte of a text in another script.
MARGIN, FOREIGN_PHRASES = 1.4, 0.6

_LETTER = regex.compile(r"\p{L}")
_OTHER = re.compile(r"[\W\d_]+")
_BUCKETS = 1_000_000


@dataclass
class LanguageModel:
    """Phrase-cutting table of one language: ``steps[state * classes + class]`` is
    ``2 * next state + (1 if a phrase ended before this byte)``."""

    name: str
    byte_class: np.ndarray
    classes: int
    steps: np.ndarray
    sample_bytes: int


def folded(text: str) -> bytes:
    return _OTHER.sub(" ", text.lower()).encode()


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = state
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
        last = state
    return moves


def language_model(name: str, text: bytes) -> LanguageModel:
    moves = suffix_automaton(text)
    used = sorted(set(text))
    byte_class = np.zeros(256, np.uint8 if len(used) < 254 else np.uint16)
    byte_class[used] = np.arange(1, len(used) + 1)  # class 0: bytes this language never shows
    classes = len(used) + 2  # the last class pads short segments
    first = np.zeros(classes, np.int32)
    for byte, state in moves[0].items():
        first[byte_class[byte]] = state
    steps = np.tile(first * 2 + 1, (len(moves), 1))
    for state, row in enumerate(moves):
        if row:
            steps[state, byte_class[list(row)]] = np.fromiter(row.values(), np.int32) * 2
    steps[:, -1] = np.arange(len(moves)) * 2
    return LanguageModel(name, byte_class, classes, steps.ravel(), len(text))


def labelled_sample(labelled: DataFrame) -> dict[str, list[bytes]]:
    """Folded texts by language from ``labelled`` (text, lang).

    The sample is bounded by the module's constants and picked by a hash of the text, so it
    does not depend on row order, and copies of a text count once. Rows without a
    language, or without letters, are left out.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = rows.withColumn("pick", F.xxhash64("text"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("pick").alias("least"))
    chosen = F.pmod("pick", F.lit(_BUCKETS)) < F.ceil(F.lit(_BUCKETS * SAMPLE_DOCUMENTS) / F.col("n"))
    sample = (
        rows.join(F.broadcast(sizes), "lang")  # one row per language
        .where(chosen | (F.col("pick") == F.col("least")))
        .groupBy("lang", "pick")
        .agg(F.first(F.substring("text", 1, SAMPLE_CHARS)).alias("text"))
        .select("lang", "pick", "text")
        .collect()
    )
    texts: dict[str, list[bytes]] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], r["pick"])):
        if _LETTER.search(row["text"]):
            texts.setdefault(row["lang"], []).append(folded(row["text"]))
    return texts


def language_models(texts: dict[str, list[bytes]]) -> list[LanguageModel]:
    share = TOTAL_SAMPLE_BYTES // max(1, len(texts))
    return [language_model(name, b" ".join(parts)[:share]) for name, parts in texts.items()]


def learn_languages(labelled: DataFrame) -> list[LanguageModel]:
    """Language models from the ``labelled_sample`` of ``labelled`` (text, lang)."""
    return language_models(labelled_sample(labelled))


def phrase_counts(model: LanguageModel, segments: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases per segment; ``segments`` is (positions, segments) of bytes."""
    classes = model.byte_class[segments]
    classes[np.arange(len(segments))[:, None] >= lengths[None, :]] = model.classes - 1
    at = np.zeros(segments.shape[1], np.int32)
    phrases = np.ones(segments.shape[1], np.int32)
    for row in classes:
        move = model.steps[at * model.classes + row]
        phrases += move & 1
        at = move >> 1
    return phrases


def parse_segments(parts: list[bytes], models: list[LanguageModel]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each segment (column) of the folded texts in each language (row), and each text's first segment."""
    counts = np.array([-(-len(p) // SEGMENT) for p in parts])
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    flat = np.frombuffer(b"".join(p.ljust(n * SEGMENT) for p, n in zip(parts, counts)), np.uint8)
    lengths = np.full(len(flat) // SEGMENT, SEGMENT)
    lengths[starts + counts - 1] = [len(p) - (n - 1) * SEGMENT for p, n in zip(parts, counts)]
    segments = np.ascontiguousarray(flat.reshape(-1, SEGMENT).T)
    return np.array([phrase_counts(m, segments, lengths) for m in models]), starts


def parse(parts: list[bytes], models: list[LanguageModel]) -> np.ndarray:
    """Phrases of each folded text (column) in each language (row)."""
    phrases, starts = parse_segments(parts, models)
    return np.add.reduceat(phrases, starts, axis=1)


def _bits(models: list[LanguageModel]) -> np.ndarray:
    """Bits that a phrase costs in each language."""
    return np.array([[math.log2(m.sample_bytes + 1)] for m in models])


def identify(texts: list[str], models: list[LanguageModel]) -> tuple[list[str], list[float]]:
    """Language and score of each text. The score is 0 for no evidence, else the share of
    the runner-up's entropy in the sum of the two best: 0.5 is a tie, 1 is certain."""
    names = [UNDETERMINED] * len(texts)
    scores = [0.0] * len(texts)
    known = [i for i, t in enumerate(texts) if _LETTER.search(t)]
    if not known or not models:
        return names, scores
    parts = [folded(texts[i]) for i in known]
    entropy = parse(parts, models) * _bits(models) / np.array([len(p) for p in parts])
    best = np.argmin(entropy, axis=0)  # a tie goes to the language that comes first by name
    for j, i in enumerate(known):
        names[i] = models[best[j]].name
        others = np.delete(entropy[:, j], best[j])
        second = others.min() if len(others) else np.inf
        scores[i] = float(second / (second + entropy[best[j], j])) if np.isfinite(second) else 1.0
    return names, scores


def detect_languages(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """One row (doc_id, lang_pred, score) per row of ``docs`` (doc_id, text).

    Whole texts are judged. A missing text, or one without a letter, gets ``und`` and score
    0; so does every row if there are no models. Repeated rows are judged one by one, and
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = identify(texts_of(rows), shared.value)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(ids, batch, "doc_id long, lang_pred string, score double")


@dataclass
class KnownLanguages:
    """Models, and the bits per byte up to which a text is taken to be in one of their languages."""

    models: list[LanguageModel]
    limit: float

    @classmethod
    def learn(cls, labelled: DataFrame) -> KnownLanguages:
        """From ``labelled`` (text, lang): the limit lies above the entropy of labelled texts that a model did not see.

        With fewer than 5 texts in every language there is nothing to compare with. Then only texts are foreign that hardly
        have two letters in a row in common with the labelled ones.
        """
        texts = labelled_sample(labelled)
        unseen = [text for parts in texts.values() for text in parts[4::5]]
        models = language_models(texts)
        if not unseen:
            return cls(models, FOREIGN_PHRASES * float(_bits(models).max(initial=0)))
        seen = language_models({name: [t for i, t in enumerate(parts) if i % 5 != 4] for name, parts in texts.items()})
        entropy = ((parse(unseen, seen) - 1) * _bits(seen)).min(0) / np.array([len(t) for t in unseen])
        return cls(models, MARGIN * float(np.quantile(entropy, 0.99)))

    def hold(self, texts: list[str]) -> list[bool]:
        """Whether each text has letters and is in a known language; without any models, letters are enough."""
        known = [bool(_LETTER.search(t)) for t in texts]
        parts = [folded(t) for t, letters in zip(texts, known) if letters]
        if parts and self.models:
            bits = _bits(self.models)
            phrases, starts = parse_segments(parts, self.models)
            # Each segment in its own best language, because a text may hold several.
            found = np.add.reduceat((phrases * bits).min(0), starts) / bits.max() - 1
            # Phrases come by chance, so a short text may have some more than its share.
            expected = self.limit * np.array([len(p) for p in parts]) / bits.max()
            near = iter((found <= expected + 3 * np.sqrt(expected)).tolist())
            known = [letters and next(near) for letters in known]
        return known


def in_known_language(docs: DataFrame, languages: KnownLanguages) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    return filter_rows(docs, lambda texts: shared.value.hold(texts))
