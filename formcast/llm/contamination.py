"""Find test items inside documents, also when some words were changed.

An item may differ from the passage by a share of its words. It is cut into one piece more than that many
edits can touch, so at least one piece stands in the passage unchanged. Documents are searched for all pieces
at once by hash, and the place around each hit is verified with Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from formcast.llm.words import Words, find_words, small_batches, windows

LONGEST_PIECE = 5
# Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000


@dataclass
class Items:
    ids: list
    words: list[np.ndarray]  # word hashes
    edits: list[int]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: sorted hashes, item and place of each


def cut_items(ids: list, texts: pa.Array, max_edits: float) -> Items:
    """Pieces of each item. Items without words have none and are never found."""
    words = find_words(texts, lower=True)
    found = Items([], [], [], {})
    pieces = defaultdict(list)
    for i, item in enumerate(ids):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        if not len(own):
            continue
        edits = int(max_edits * len(own))
        step = len(own) // (edits + 1)
        size = min(step, LONGEST_PIECE)
        runs, _ = windows(_one(own), size)
        for k in range(edits + 1):
            pieces[size].append((runs[k * step], len(found.ids), k * step))
        found.ids.append(item)
        found.words.append(own)
        found.edits.append(edits)
    for size, rows in pieces.items():
        rows.sort()
        hashes, item, place = zip(*rows, strict=True)
        found.pieces[size] = np.array(hashes, np.uint64), np.array(item), np.array(place)
    return found


def _one(hashes: np.ndarray) -> Words:
    """The words of one text, from their hashes alone."""
    none = np.zeros(len(hashes), np.int64)
    return Words(np.zeros(0, np.uint8), none, none, hashes, np.array([0, len(hashes)]))


def edit_distance(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``pattern`` and any part of ``text``, and where the nearest part ends.

    Myers' algorithm: one bit per word of the pattern holds whether the distance grows there.
    """
    m = len(pattern)
    places = defaultdict(int)
    for i, word in enumerate(pattern.tolist()):
        places[word] |= 1 << i
    every, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = every, 0, m
    best, end = m, 0
    for j, word in enumerate(text.tolist(), 1):
        same = places.get(word, 0)
        flat = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (every & ~(flat | up)), up & flat
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(flat | rise)) & every, rise & flat & every
        if distance < best:
            best, end = distance, j
    return best, end


def search(items: Items, texts: pa.Array) -> list[tuple[int, int, int, int]]:
    """(text, item, edits, word at which the passage ends) for each item found in each text, its nearest place only."""
    words = find_words(texts, lower=True)
    places = defaultdict(set)
    for size, (hashes, item, place) in items.pieces.items():
        runs, at = windows(words, size)
        # A small table of hash beginnings leaves few runs to look up.
        begins = np.zeros(1 << 16, bool)
        begins[hashes >> np.uint64(48)] = True
        maybe = np.flatnonzero(begins[runs >> np.uint64(48)])
        low, high = np.searchsorted(hashes, runs[maybe]), np.searchsorted(hashes, runs[maybe], side="right")
        text_of = words.text_of
        for k in np.flatnonzero(high > low):
            for piece in range(low[k], high[k]):
                places[int(text_of[at[maybe[k]]]), int(item[piece])].add(int(at[maybe[k]] - place[piece]))
    found = []
    for (text, i), starts in sorted(places.items()):
        size, edits = len(items.words[i]), items.edits[i]
        best, checked = (edits + 1, 0), None
        for start in sorted(starts):
            # Starts this near to each other lie in one window, which reaches as far again.
            if checked is not None and start - checked <= edits:
                continue
            checked = start
            low, high = max(start - edits, words.first[text]), min(start + size + 2 * edits, words.first[text + 1])
            distance, end = edit_distance(items.words[i], words.hashes[low:high])
            best = min(best, (distance, int(low - words.first[text] + end)))
        if best[0] <= edits:
            found.append((text, i, *best))
    return found


def find_test_items(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.15) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, edits, and end_word of the passage.

    A passage counts if at most ``max_edits`` of the item's words are changed, added or left out; case doesn't
    matter. Items and texts that are null or have no words are never found. Repeated rows are listed each.
    Items go to the executors in groups of a bounded number, each group against all documents.
    """
    schema = StructType([documents.schema["doc_id"], benchmark.schema["item_id"], StructField("edits", IntegerType()), StructField("end_word", IntegerType())])
    arrow = to_arrow_schema(schema)
    parts = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    result = None
    for k in range(parts):
        rows = benchmark.filter(part == k).select("item_id", "text").toArrow()
        items = cut_items(rows.column("item_id").to_pylist(), pa.concat_arrays([pa.array([], pa.string()), *(c.cast(pa.string()) for c in rows.column("text").chunks)]), max_edits)

        def hits(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = search(items, batch.column("text"))
                if found:
                    text, item, edits, end = zip(*found, strict=True)
                    ids = batch.column("doc_id").take(pa.array(text))
                    yield pa.RecordBatch.from_arrays([ids, pa.array([items.ids[i] for i in item], arrow.field(1).type), pa.array(edits, pa.int32()), pa.array(end, pa.int32())], schema=arrow)

        found = documents.select("doc_id", "text").mapInArrow(hits, schema)
        result = found if result is None else result.unionByName(found)
    return result
