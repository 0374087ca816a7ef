"""Tell the languages of texts, span by span.

Every word gets a score in each language from its letter triples. The script of a word rules out languages
not written in it. The Viterbi path through a text's words then finds the languages in their order, where
changing language costs a penalty, so one borrowed word doesn't end a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from formcast.llm.sampling import labelled_sample
from formcast.llm.words import Words, find_words, small_batches, text_bytes

SLOTS = 1 << 15
SCRIPTS = {"latin": (0xC3, 0xCA), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDB), "south_asian": (0xE0, 0xE1), "han_kana": (0xE3, 0xE9), "hangul": (0xEA, 0xED)}
"""First bytes (inclusive) of the UTF-8 letters of each script; ASCII letters count as Latin."""
RULED_OUT = np.float32(-1e4)

_SCRIPT = np.zeros(256, np.uint8)
_SCRIPT[65:91] = _SCRIPT[97:123] = 1
for _number, (_low, _high) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[_low : _high + 1] = _number


@dataclass
class LanguageModel:
    languages: list[str]
    triples: np.ndarray  # log probability by slot and language
    scripts: np.ndarray  # by script number and language: 0, or RULED_OUT


def _triples(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the triples that end at each byte of each word (begun by two blanks), and each word's first."""
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    here = np.repeat(words.starts, lengths) + place
    letters = words.data[here].astype(np.uint32)
    one, two = np.roll(letters, 1), np.roll(letters, 2)
    one[place < 1] = 32
    two[place < 2] = 32
    return ((letters + one * 263 + two * 69169) * np.uint32(2654435761)) >> np.uint32(17), first


def _word_scripts(words: Words) -> np.ndarray:
    if not len(words.starts):
        return np.zeros(0, np.uint8)
    edges = np.stack([words.starts, words.ends], 1).ravel()
    kinds = np.append(_SCRIPT[words.data], np.uint8(0))
    return np.maximum.reduceat(kinds, edges)[::2]


def fit_languages(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Learn from texts whose language is known."""
    names = sorted(set(languages))
    triples, scripts = np.ones((SLOTS, len(names))), np.zeros((len(SCRIPTS) + 1, len(names)))
    label = np.array(languages, object)
    for k, name in enumerate(names):
        words = find_words(texts.filter(pa.array(label == name)), lower=True)
        triples[:, k] += np.bincount(_triples(words)[0], minlength=SLOTS)
        scripts[:, k] = np.bincount(_word_scripts(words), minlength=len(SCRIPTS) + 1)
    # A language has the scripts of at least one in fifty of its words; words without letters fit all.
    fits = scripts >= 0.02 * np.maximum(scripts.sum(0), 1)
    fits[0] = True
    fits[~fits.any(1)] = True
    return LanguageModel(names, np.log(triples / triples.sum(0)).astype(np.float32), np.where(fits, 0, RULED_OUT).astype(np.float32))


def word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Score of each word in each language."""
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    slots, first = _triples(words)
    scripts = _word_scripts(words)
    return np.add.reduceat(model.triples[slots], first) * (scripts > 0)[:, None] + model.scripts[scripts]


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of each word on its text's best path; all texts advance together, word by word."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    active = len(counts) - np.searchsorted(counts[::-1], np.arange(counts[0] if len(counts) else 0), side="right")
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    came_from = np.zeros(scores.shape, np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    for t, n in enumerate(active):
        at, now = begin[:n] + t, total[:n]
        if t:
            best = now.argmax(1)
            top = now[np.arange(n), best][:, None] - np.float32(penalty)
            came_from[at] = np.where(now >= top, own, best[:, None])
            np.maximum(now, top, out=now)
        now += scores[at]
    path = np.zeros(len(scores), np.uint8)
    state = total.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def _no_letter(text: str | None) -> bool:
    return not text or not any(c.isalpha() for c in text)


def tell_languages(documents: DataFrame, known: DataFrame, penalty: float = 12.0, per_language: int = 400, longest: int = 20_000) -> DataFrame:
    """Per row of ``documents``: doc_id, lang_pred, score and spans.

    Learns from ``known`` (text and lang; about ``per_language`` texts of each language, none over
    ``longest`` characters). spans are (start, end, lang) in code points, end exclusive. lang_pred is the
    language with the most letters and score its share of them. Texts that are null or have no letter get
    ``und``, score 0 and no spans, and so does every text if nothing is known. Other columns are ignored.
    """
    sample = labelled_sample(known, "lang", per_language, longest).toArrow()
    texts = sample.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks or [pa.array([], pa.string())])
    model = fit_languages(texts, sample.column("lang").to_pylist())
    out = pa.schema([("doc_id", id_type(documents)), ("lang_pred", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))])

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(out.field("doc_id").type), *_tell(model, batch.column("text"), penalty, out)], schema=out)

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(told, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def id_type(documents: DataFrame) -> pa.DataType:
    return to_arrow_type(documents.schema["doc_id"].dataType)


def _tell(model: LanguageModel, texts: pa.Array, penalty: float, out: pa.Schema) -> list[pa.Array]:
    words = find_words(texts, lower=True)
    n, many = len(texts), len(model.languages)
    path = best_paths(word_scores(model, words), words.first, penalty) if many else np.zeros(len(words.starts), np.uint8)
    letters = np.concatenate([[0], np.cumsum(_SCRIPT[words.data] > 0)])
    weight = letters[words.ends] - letters[words.starts]
    shares = np.bincount(words.text_of * max(many, 1) + path, weights=weight, minlength=n * max(many, 1)).reshape(n, max(many, 1))
    total, best = shares.sum(1), shares.argmax(1)
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    text_of = words.text_of
    change = np.ones(len(path) + 1, bool)
    change[1:-1] = (path[1:] != path[:-1]) | (text_of[1:] != text_of[:-1])
    cuts = np.flatnonzero(change) if len(path) else np.zeros(1, int)
    begin, last = cuts[:-1], cuts[1:] - 1
    unknown = [not many or _no_letter(text) for text in texts.to_pylist()]
    known = ~np.array(unknown, bool)[text_of[begin]]
    begin, last = begin[known], last[known]
    text_start = points[text_bytes(texts)[1]]
    names = pa.array(model.languages, pa.string())
    spans = pa.StructArray.from_arrays(
        [
            pa.array((points[words.starts[begin]] - text_start[text_of[begin]]).astype(np.int32)),
            pa.array((points[words.ends[last]] - text_start[text_of[begin]]).astype(np.int32)),
            names.take(pa.array(path[begin].astype(np.int64))),
        ],
        fields=list(out.field("spans").type.value_type),
    )
    offsets = np.searchsorted(text_of[begin], np.arange(n + 1)).astype(np.int32)
    lang = pa.array([None if u else model.languages[b] for u, b in zip(unknown, best, strict=True)], pa.string()).fill_null("und")
    score = np.where(unknown, 0.0, shares[np.arange(n), best] / np.maximum(total, 1))
    return [lang, pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans, type=out.field("spans").type)]
