"""Score texts by cross-entropy difference: how much better a model of target texts predicts them than one of all texts.

Both models are word bigrams that fall back on single words, with one vocabulary and one set of n-grams, so
their losses differ only by what the texts are like. All n-grams that occur twice or more are in both models.

No task holds a whole model. Texts are dealt into chunks, and each chunk sends its distinct n-grams, sorted and
packed, to where equal ones meet. There they are added up, and each chunk gets the totals of its own n-grams
back, in the order in which it sent them. With those its texts can be scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from formcast.llm.words import Words, find_words, mix, small_batches
from formcast.sources.store import stored

# Bytes of text in a chunk.
CHUNK = 16 << 20
# Bytes of text of which the words are held at a time.
AT_ONCE = 2 << 20
# Counted n-grams per task where equal ones are added up.
MEET = 2_000_000
# Weight of the pair's share against the single word's.
PAIRS = 0.6
_PAIR = np.uint64(0xA0761D6478BD642F)


def _singles(words: Words) -> np.ndarray:
    """Number of each word: a hash of 63 bits, like that of a pair."""
    return words.hashes >> np.uint64(1)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word with the one before it, and whether there is one in its text."""
    before = np.roll(words.hashes, 1)
    has = np.ones(len(before), bool)
    has[words.first[:-1][words.counts > 0]] = False
    return mix(before * _PAIR ^ words.hashes) >> np.uint64(1), has


def _packed(grams: np.ndarray) -> bytes:
    """Sorted hashes as their differences: first all lowest bytes, last all highest, which are zeros and compress well."""
    return np.diff(grams, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(blob: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(steps.ravel(), dtype=np.uint64)


def _by_chunk(rows: DataFrame, chunks: int, without_id: Column) -> DataFrame:
    """``rows`` with a number of the chunk that doc_id belongs to; rows without one are dealt by ``without_id``."""
    return rows.withColumn("chunk", F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64(without_id)).otherwise(F.xxhash64("doc_id")), F.lit(chunks)).cast("int"))


def _sent(texts: DataFrame, marked: DataFrame, meetings: int) -> DataFrame:
    """Per chunk and meeting place, the chunk's distinct n-grams there with their counts in all and in target texts."""
    places = np.arange(1, meetings, dtype=np.uint64) * np.uint64(2**63 // meetings)
    names = ["chunk", "meeting", "grams", "every", "target"]
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]

    def count(documents: pa.Table, marked: pa.Table) -> pa.Table:
        documents = documents.combine_chunks()
        if not documents.num_rows:
            return pa.table([pa.array([], kind) for kind in kinds], names)
        targets, parts = marked.column("doc_id").combine_chunks(), []
        for batch in small_batches(documents.to_batches(), AT_ONCE):
            words = find_words(batch.column("text"), lower=True)
            is_target = pc.is_in(batch.column("doc_id"), value_set=targets)
            wanted = np.repeat(is_target.to_numpy(zero_copy_only=False), words.counts)
            pairs, has = _pairs(words)
            # The lowest bit tells target texts from others, so one sort brings equal n-grams together.
            parts.append(np.concatenate([_singles(words), pairs[has]]) << np.uint64(1) | np.concatenate([wanted, wanted[has]]))
        sent = np.concatenate(parts)
        parts.clear()
        if not len(sent):
            return pa.table([pa.array([], kind) for kind in kinds], names)
        sent.sort()
        grams = sent >> np.uint64(1)
        begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        every = np.diff(np.append(begins, len(sent)))
        target = np.add.reduceat(sent & np.uint64(1), begins)
        grams = grams[begins]
        cuts = np.searchsorted(grams, places)
        filled = np.flatnonzero(np.diff(np.concatenate([[0], cuts, [len(grams)]])))
        hashes, *counts = (np.split(x, cuts) for x in (grams, every.astype(np.uint32), target.astype(np.uint32)))
        blobs = [pa.array([_packed(hashes[k]) for k in filled], pa.binary()), *(pa.array([part[k].tobytes() for k in filled], pa.binary()) for part in counts)]
        chunk = pa.array(np.full(len(filled), documents.column("chunk")[0].as_py()), pa.int32())
        return pa.table([chunk, pa.array(filled, pa.int32()), *blobs], names)

    return texts.groupBy("chunk").cogroup(marked.groupBy("chunk")).applyInArrow(count, "chunk int, meeting int, grams binary, every binary, target binary")


def _answered(sent: DataFrame, meetings: int) -> DataFrame:
    """Per row of ``sent``, the total counts of its n-grams, 0 for those that occur once in all.

    One more row per task, without a chunk, has the number of n-grams that occur more often, and their total counts.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, parts = [], []
        for batch in batches:
            asking += zip(batch.column("chunk").to_pylist(), batch.column("meeting").to_pylist(), strict=True)
            for hashes, *counts in zip(*(batch.column(name) for name in ("grams", "every", "target")), strict=True):
                parts.append([_unpacked(hashes.as_buffer()), *(np.frombuffer(x.as_buffer(), np.uint32) for x in counts)])
        if not parts:
            return
        ends = np.cumsum([len(part[0]) for part in parts])[:-1]
        grams, *counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        parts.clear()
        order = np.argsort(grams)
        grams = grams[order]
        new = np.append(True, grams[1:] != grams[:-1])
        begins = np.flatnonzero(new)
        totals = [np.add.reduceat(x[order], begins, dtype=np.int64) for x in counts]
        often = totals[0] > 1
        sums = np.array([often.sum(), *(x[often].sum() for x in totals)], np.int64)
        which = np.empty(len(order), np.int32)
        which[order] = np.cumsum(new) - 1
        answers = [np.split((x * often).astype(np.float32)[which], ends) for x in totals]
        chunks, places = zip(*asking, strict=True)
        blobs = [pa.array([*(x.tobytes() for x in answer), last], pa.binary()) for answer, last in zip(answers, (sums.tobytes(), None), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([*chunks, None], pa.int32()), pa.array([*places, None], pa.int32()), *blobs], ["chunk", "meeting", "every", "target"])

    return sent.repartition(meetings, "meeting").mapInArrow(add, "chunk int, meeting int, every binary, target binary")


@dataclass
class Models:
    """What both models know of a chunk's n-grams.

    ``grams`` are sorted by hash, ``counts`` has how often each occurs in all texts and in target texts. ``size``
    is the number of n-grams in the whole models, ``words`` the number of words that each was made from.
    """

    grams: np.ndarray
    counts: np.ndarray
    size: int
    words: np.ndarray

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of each n-gram in both, 0 if it isn't known."""
        if not len(self.grams):
            return np.zeros((len(hashes), 2), np.float32)
        at = np.minimum(np.searchsorted(self.grams, hashes), len(self.grams) - 1)
        return self.counts[at] * (self.grams[at] == hashes)[:, None]

    def losses(self, words: Words) -> np.ndarray:
        """Negative log probability of each word in three cases: in the model of all texts, and in that of target
        texts if its own text is one and if not. A word is predicted without its own count.
        """
        cases, own = [0, 1, 1], np.array([1, 1, 0], np.float32)
        single = np.maximum(self.lookup(_singles(words))[:, cases] - own, 0)
        pairs, has = _pairs(words)
        before = np.roll(single, 1, axis=0) * has[:, None]
        after = np.minimum(np.maximum(self.lookup(pairs)[:, cases] - own, 0), before) / np.maximum(before, 1)
        # Words outside the vocabulary count once in both models.
        alone = (single + 1) / (self.words[cases] + self.size + 1)
        return -np.log(np.where(before > 0, PAIRS * after + (1 - PAIRS) * alone, alone))


def score_by_difference(spark: SparkSession, documents: DataFrame, target: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id and text): doc_id, n_tokens, target_loss, background_loss and score.

    Losses are means per word in nats; score is background_loss - target_loss, higher for texts more like the
    target ones, which are those whose doc_id is in ``target``. Texts that are null or have no words have 0
    tokens and null losses. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = text_bytes // CHUNK + 8
    meetings = max(int(spark.conf.get("spark.sql.shuffle.partitions")), text_bytes // 3 // MEET + 1)
    ids = target.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType)).filter("doc_id is not null").distinct()
    texts = _by_chunk(documents, chunks, F.col("text"))
    answers = stored(spark, _answered(_sent(texts, _by_chunk(ids, chunks, F.lit(0)), meetings), meetings), "ngram_counts")
    sums = [np.frombuffer(row["every"], np.int64) for row in answers.filter("chunk is null").select("every").collect()]
    size, *totals = np.sum([np.zeros(3, np.int64), *sums], axis=0)
    total_words = np.array(totals) / 2

    cases = ["background_loss", "inside", "outside"]
    schema = StructType([documents.schema["doc_id"], StructField("n_tokens", LongType()), *(StructField(n, DoubleType()) for n in cases)])
    arrow = to_arrow_schema(schema)

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        batches = documents.combine_chunks().to_batches()
        grams = [np.zeros(0, np.uint64)]
        for batch in small_batches(batches, AT_ONCE):
            words = find_words(batch.column("text"), lower=True)
            pairs, has = _pairs(words)
            grams.append(np.unique(np.concatenate([_singles(words), pairs[has]])))
        answers = answers.sort_by("meeting")
        counts = [np.frombuffer(b"".join(answers.column(name).to_pylist()), np.float32) for name in ("every", "target")]
        models = Models(np.unique(np.concatenate(grams)), np.stack(counts, 1), size, total_words)
        del answers, counts, grams
        scored = []
        for batch in small_batches(batches, AT_ONCE):
            words = find_words(batch.column("text"), lower=True)
            n = words.counts
            sums = np.concatenate([np.zeros((1, 3)), np.cumsum(models.losses(words), axis=0, dtype=np.float64)])
            means = np.diff(sums[words.first], axis=0) / np.maximum(n, 1)[:, None]
            scored.append(pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), *(pa.array(x, mask=n == 0) for x in means.T)], schema=arrow))
        return pa.Table.from_batches(scored, arrow)

    # Every text is scored for both cases; only the numbers meet the target's ids.
    losses = texts.groupBy("chunk").cogroup(answers.filter("chunk is not null").groupBy("chunk")).applyInArrow(score, schema)
    losses = losses.join(ids.withColumn("target", F.lit(True)), "doc_id", "left")
    losses = losses.withColumn("target_loss", F.when(F.col("target"), F.col("inside")).otherwise(F.col("outside")))
    return losses.select("doc_id", "n_tokens", "target_loss", "background_loss", (F.col("background_loss") - F.col("target_loss")).alias("score"))
