"""SentencePiece encoding with seeded merge-dropout, and its inverse.

Byte-pair encoding starts from single characters and keeps merging the neighbours whose union ranks best
in the vocabulary. With dropout, some candidate merges are skipped, so that a model sees the same word in
different pieces. Whether a merge is skipped depends on a hash keyed with the seed, the document's text, the word's
place in it, the place in the word and the merged piece: every occurrence of a word is varied on its own, and the
outcome can be repeated on any cluster without random state.

Occurrences of a word in a batch that skip the same merges are merged once, all in step, one agenda row for each. Characters
outside the vocabulary become byte pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.common import map_batches, mix64, texts_of


@dataclass(frozen=True)
class Dropout:
    """Share of merges skipped; seed."""

    rate: float = 0.1
    seed: int = 0


#: Words end before a space that follows a character, and at line ends; no piece goes across.
_WORDS = re.compile(r" *[^ \n]+|\n| +")
_NEVER = np.iinfo(np.int32).max
#: Words are merged in step with others of about their length; longer ones, which are rare, one by one.
_WIDTHS = (4, 8, 12, 16, 24, 48)
#: Words handled at a time, which bounds memory.
_PART = 50_000
#: Words that occur so often in a batch are merged once for all occurrences with the same merges skipped.
_OFTEN = 8


@dataclass
class Vocabulary:
    """Pieces as text with plain spaces; ``joins``: sorted keys ``left * size + right`` with the piece they form."""

    symbols: dict[str, int]
    size: int
    joins: np.ndarray
    joined: np.ndarray
    order: np.ndarray
    raw_bytes: np.ndarray
    raw_begins: np.ndarray
    raw_sizes: np.ndarray
    byte_ids: list[int]
    characters: dict[int, str]
    by_code: np.ndarray
    longest: int

    def symbols_of(self, text: str) -> np.ndarray:
        """Symbol of each character; one outside the vocabulary is ``~code point``."""
        return self.by_code[np.frombuffer(text.encode("utf-32-le"), np.uint32)]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """Merge tables of a BPE model file with byte pieces."""
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = source.id_to_piece(list(range(source.get_piece_size())))
    special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in range(len(names))]
    is_byte = [source.is_byte(i) for i in range(len(names))]
    if sum(is_byte) != 256:
        raise ValueError("the model has no byte pieces, so it cannot encode every text")
    texts = {i: n.replace("▁", " ") for i, n in enumerate(names) if not (special[i] or is_byte[i])}
    if any("\n" in t or " " in t.lstrip(" ") for t in texts.values()):
        raise ValueError("the model has pieces that go across words")
    symbols = {t: i for i, t in texts.items()}
    for char in sorted({c for t in texts.values() for c in t} - symbols.keys()):
        symbols[char] = len(names) + len(symbols) - len(texts)  # only ever part of a longer piece
    size = len(names) + len(symbols) - len(texts)
    pairs = [
        (symbols[t[:k]] * size + symbols[t[k:]], i)
        for i, t in texts.items()
        for k in range(1, len(t))
        if t[:k] in symbols and t[k:] in symbols
    ]
    joins, joined = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    scores = np.array([source.get_score(i) for i in range(len(names))])
    order = np.empty(len(names), np.int32)
    order[np.lexsort((np.arange(len(names)), -scores))] = np.arange(len(names))
    byte_ids = [i for i in range(len(names)) if is_byte[i]]
    raw = [texts.get(i, "").encode() for i in range(len(names))]
    for i in byte_ids:
        raw[i] = bytes([int(names[i][3:5], 16)])
    byte_ids.sort(key=lambda i: raw[i])
    characters = {i: c for c, i in symbols.items() if i >= len(names)}
    by_code = ~np.arange(0x110000, dtype=np.int32)
    for text, i in symbols.items():
        if len(text) == 1:
            by_code[ord(text)] = i
    raw_sizes = np.array([len(r) for r in raw], np.int64)
    return Vocabulary(
        symbols, size, joins.copy(), joined.copy(), order,
        np.frombuffer(b"".join(raw), np.uint8), np.cumsum(raw_sizes) - raw_sizes, raw_sizes, byte_ids, characters, by_code,
        max(map(len, symbols)),
    )


def _ranked(left: np.ndarray, right: np.ndarray, places: np.ndarray, keys: np.ndarray, voc: Vocabulary, rate: float):
    """Merged piece and agenda order of neighbours; the order is ``_NEVER`` if they don't merge or are skipped."""
    wanted = left.astype(np.int64) * voc.size + right
    wanted[(left < 0) | (right < 0)] = -1
    at = np.minimum(np.searchsorted(voc.joins, wanted), len(voc.joins) - 1)
    piece = np.where(voc.joins[at] == wanted, voc.joined[at], -1).astype(np.int32)
    order = np.where(piece >= 0, voc.order[piece], _NEVER)
    if rate > 0:
        order[_skipped(keys, mix64(places.astype(np.uint64) * np.uint64(voc.size) + piece.astype(np.uint64)), rate)] = _NEVER
    return piece, order


def _skipped(keys: np.ndarray, merges: np.ndarray, rate: float) -> np.ndarray:
    return mix64(keys ^ merges) < np.uint64(min(rate * 2.0**64, 2.0**64 - 2048))


def merge_long_word(word: str, key: np.ndarray, voc: Vocabulary, rate: float) -> np.ndarray:
    """The same merges as :func:`merge_words`, with a heap as agenda."""
    symbols = voc.symbols_of(word)
    places = np.arange(len(word))
    after, before = places + 1, places - 1
    piece, order = _ranked(symbols[:-1], symbols[1:], places[:-1], key, voc, rate)
    pairs = zip(order.tolist(), places.tolist(), piece.tolist(), symbols[:-1].tolist(), symbols[1:].tolist())
    agenda = [entry for entry in pairs if entry[0] != _NEVER]
    heapq.heapify(agenda)
    alive = np.ones(len(word), bool)
    while agenda:
        _, at, merged, left, right = heapq.heappop(agenda)
        if not alive[at] or after[at] == len(word) or (symbols[at], symbols[after[at]]) != (left, right):
            continue  # one of the two has been merged since
        alive[after[at]] = False
        symbols[at] = merged
        after[at] = after[after[at]]
        if after[at] < len(word):
            before[after[at]] = at
        lefts = np.array([i for i in (before[at], at) if i >= 0 and after[i] < len(word)], np.int64)
        if len(lefts):
            piece, order = _ranked(symbols[lefts], symbols[after[lefts]], lefts, key, voc, rate)
            for i, p, o in zip(lefts.tolist(), piece.tolist(), order.tolist()):
                if o != _NEVER:
                    heapq.heappush(agenda, (o, i, p, int(symbols[i]), int(symbols[after[i]])))
    return symbols[alive]


def merge_words(words: list[str], keys: np.ndarray, voc: Vocabulary, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Symbols left when each word's agenda is empty, in one array, and their number for each word."""
    lengths = np.array([len(w) for w in words], np.int64)
    sizes = np.zeros(len(words), np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []  # words, and their symbols one after the other

    def finish(rows: np.ndarray, symbols: np.ndarray, counts: np.ndarray) -> None:
        sizes[rows] = counts
        done.append((rows, symbols[np.arange(symbols.shape[1]) < counts[:, None]]))

    for i in np.flatnonzero(lengths > _WIDTHS[-1]):
        left = merge_long_word(words[i], keys[i : i + 1], voc, rate)
        finish(np.array([i]), left[None], np.array([len(left)]))
    for low, width in zip((0, *_WIDTHS), _WIDTHS):
        rows = np.flatnonzero((lengths > low) & (lengths <= width))
        if not len(rows):
            continue
        symbols = np.full((len(rows), width + 1), -1, np.int32)
        counts, own = lengths[rows], keys[rows]
        symbols[np.arange(width + 1) < counts[:, None]] = voc.symbols_of("".join(words[i] for i in rows))
        places = np.tile(np.arange(width + 1, dtype=np.int32), (len(rows), 1))
        piece, order = _ranked(symbols[:, :-1], symbols[:, 1:], places[:, :-1], own[:, None], voc, rate)
        while len(rows):
            best = np.argmin(order, axis=1)
            going = order[np.arange(len(rows)), best] != _NEVER
            if not going.all():
                finish(rows[~going], symbols[~going], counts[~going])
                rows, best, counts, own = rows[going], best[going], counts[going], own[going]
                symbols, places, piece, order = symbols[going], places[going], piece[going], order[going]
            line = np.arange(len(rows))
            symbols[line, best] = piece[line, best]
            counts = counts - 1
            # Close the gap behind the merged symbol; the last column is always free.
            source = np.arange(width)
            source = source + (source > best[:, None]) + line[:, None] * (width + 1)
            symbols[:, :-1], places[:, :-1] = symbols.ravel()[source], places.ravel()[source]
            symbols[:, -1] = -1
            source = np.minimum(source - line[:, None], line[:, None] * width + width - 1)
            piece, order = piece.ravel()[source], order.ravel()[source]
            order[:, -1] = _NEVER
            for at in (best - 1, best):
                there = np.flatnonzero((at >= 0) & (at < width))
                a = at[there]
                piece[there, a], order[there, a] = _ranked(
                    symbols[there, a], symbols[there, a + 1], places[there, a], own[there], voc, rate
                )
    result = np.zeros(sizes.sum(), np.int32)
    begins = np.cumsum(sizes) - sizes
    for rows, symbols in done:
        result[_ranges(begins[rows], sizes[rows])] = symbols
    return result, sizes


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of several stretches, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _with_bytes(symbols: np.ndarray, sizes: np.ndarray, voc: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The same with characters that are no piece spelled in byte pieces."""
    odd = np.flatnonzero((symbols < 0) | (symbols >= len(voc.raw_sizes)))
    if not len(odd):
        return symbols, sizes
    chars = [chr(~s) if s < 0 else voc.characters[s] for s in symbols[odd].tolist()]
    spelled = [[voc.byte_ids[b] for b in c.encode()] for c in chars]
    widths = np.ones(len(symbols), np.int64)
    widths[odd] = [len(s) for s in spelled]
    ends = np.cumsum(widths)
    result = np.repeat(symbols, widths)
    result[_ranges((ends - widths)[odd], widths[odd])] = [i for s in spelled for i in s]
    return result, np.diff(np.append(0, ends)[np.append(0, np.cumsum(sizes))])


class _Numbered(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def occurrence_keys(text: str, words: int, seed: int) -> np.ndarray:
    """What decides on skipped merges in each word of a text."""
    return mix64(np.uint64(xxhash.xxh3_64_intdigest(text, seed)) ^ mix64(np.arange(1, words + 1, dtype=np.uint64)))


def _possible_merges(words: list[str], voc: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all merges that could come up in each word, in one array, and their number for each word."""
    found, sizes = [], []
    for word in words:
        before = len(found)
        for i in range(len(word) - 1):
            for j in range(i + 2, min(len(word), i + voc.longest) + 1):
                piece = voc.symbols.get(word[i:j])
                if piece is not None:
                    found.append(i * voc.size + piece)
        sizes.append(len(found) - before)
    return mix64(np.array(found, np.uint64)), np.array(sizes, np.int64)


def _skip_sets(used: np.ndarray, keys: np.ndarray, words: list[str], voc: Vocabulary, rate: float) -> np.ndarray:
    """A hash for each occurrence ``used`` of a word: equal for the same word with the same merges skipped."""
    times = np.bincount(used, minlength=len(words)).tolist()
    compared = [n >= _OFTEN and len(w) <= _WIDTHS[-1] for w, n in zip(words, times)]
    merges, sizes = _possible_merges([w if c else "" for w, c in zip(words, compared)], voc)
    begins, sets = np.cumsum(sizes) - sizes, mix64(used.astype(np.uint64) + np.uint64(1))
    for at in range(0, len(used) if rate > 0 else 0, _PART):
        part = slice(at, at + _PART)
        counts = sizes[used[part]]
        drawn = merges[_ranges(begins[used[part]], counts)]
        drawn[~_skipped(np.repeat(keys[part], counts), drawn, rate)] = 0
        sums, ends = np.append(np.uint64(0), np.cumsum(drawn)), np.cumsum(counts)
        sets[part] += sums[ends] - sums[ends - counts]
    if rate > 0:
        alone = ~np.array(compared, bool)[used]
        sets[alone] ^= keys[alone]  # merging is cheaper than comparing
    return sets


def encode_texts(texts: list[str], voc: Vocabulary, dropout: Dropout) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in one array, and where each text's pieces end."""
    numbers = _Numbered()
    used, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for text in texts:
        # The model expects a space before the first word.
        words = _WORDS.findall(" " + text) if text else []
        used.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        keys.append(occurrence_keys(text, len(words), dropout.seed))
    ends = np.cumsum([len(u) for u in used[1:]], dtype=np.int64)
    order, key, words = np.concatenate(used), np.concatenate(keys), list(numbers)
    _, firsts, same = np.unique(_skip_sets(order, key, words, voc, dropout.rate), return_index=True, return_inverse=True)
    parts = [
        merge_words([words[i] for i in order[part].tolist()], key[part], voc, dropout.rate)
        for part in np.split(firsts, range(_PART, len(firsts), _PART))
    ]
    merged, sizes = _with_bytes(*map(np.concatenate, zip(*parts)), voc)
    begins, sizes = (np.cumsum(sizes) - sizes)[same], sizes[same]
    return merged[_ranges(begins, sizes)], np.append(0, np.cumsum(sizes))[ends]


def decode_pieces(ids: np.ndarray, ends: np.ndarray, voc: Vocabulary) -> list[str]:
    """The texts that stretches of ``ids`` stand for; ``ends`` tells where each one ends."""
    begins, sizes = voc.raw_begins[ids], voc.raw_sizes[ids]
    spelled = voc.raw_bytes[_ranges(begins, sizes)].tobytes()
    limits = np.append(0, np.append(0, np.cumsum(sizes))[ends]).tolist()
    # The first space was put there by the encoder.
    return [spelled[a + 1 : b].decode() for a, b in zip(limits, limits[1:])]


def encode_documents(
    docs: DataFrame, model: bytes, dropout: Dropout = Dropout(), decoded: bool = False
) -> DataFrame:
    """One row (doc_id, pieces) per row of ``docs`` (doc_id, text), with the piece ids of the whole text.

    A missing text counts as empty and has no pieces. Rows with equal text have equal pieces.
    Other columns are ignored. ``model`` is the content of a SentencePiece BPE model file. With ``decoded``, the
    pieces are decoded in the same pass, and their text is a third column.
    """
    names = ["doc_id", "pieces", "text"][: 2 + decoded]

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        voc = vocabulary(model)
        ids, ends = encode_texts(texts_of(rows), voc, dropout)
        pieces = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
        text = [pa.array(decode_pieces(ids, ends, voc), pa.string())] if decoded else []
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pieces, *text], names)

    schema = "doc_id long, pieces array<int>" + ", text string" * decoded
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), batch, schema)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, pieces) with the text that the pieces stand for; no pieces give an empty text."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        lists = rows.column("pieces").fill_null([])
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([len(x) for x in lists], dtype=np.int64)
        texts = decode_pieces(ids, ends, vocabulary(model))
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "pieces", "text"])

    return map_batches(encoded.select("doc_id", "pieces"), batch, "doc_id long, pieces array<int>, text string")
