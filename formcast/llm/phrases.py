"""Find phrases whose words keep company, by dynamic itemset counting.

The texts are dealt into shards that are scanned one after another, round and round. Counting starts with single
words. As soon as both phrases that a longer one is made of have occurred often enough, the longer one is counted too,
from the next shard on, and each phrase is counted until it has seen every shard once. So words, pairs and longer
phrases are counted side by side, and a phrase that can't be frequent is hardly ever counted at all.

Scans know the frequent phrases by one bit for each range of hashes, in a filter of bounded size that only ever gains
bits. A bit shared by chance lets a phrase be counted too early, which costs time but changes no count. The counts lie
sorted and packed, in as many places as there are tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.words import Words, find_words, mix, small_batches, span_hashes, text_bytes
from formcast.session import new_output_dir
from formcast.sources.store import Renewed, stored, write_table

SHARDS = 4
# Bytes of text that a scan reads at a time.
AT_ONCE = 2 << 20
# Counted phrases that a scan holds before it sends them on, and that meet in one place.
HELD = 3_000_000
MEET = 4_000_000
# Bits of the filter of frequent phrases, as powers of two.
LEAST_BITS, MOST_BITS = 20, 29
UNKNOWN = "und"

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[9, 32]] = True
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _has(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each hash."""
    at = hashes >> np.uint64(64 - (8 * len(known) - 1).bit_length())
    return known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def _bits(hashes: np.ndarray, width: int, places: int) -> bytes:
    """The filter's bits for the hashes of one of ``places`` equal ranges."""
    at = (hashes >> np.uint64(64 - width)) % np.uint64((1 << width) // places)
    bits = np.zeros((1 << width) // places, bool)
    bits[at] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _read(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a batch of texts, their hashes, which differ by language, and whether each goes on in the piece of text of the one before."""
    words = find_words(batch.column("text"), lower=True, in_word=lambda data: ~_BETWEEN[data])
    langs, offsets = text_bytes(batch.column("lang"))
    text_of = words.text_of
    hashes = mix(words.hashes * _NEXT ^ span_hashes(langs, offsets[:-1], offsets[1:])[text_of])
    piece = np.cumsum(_BREAK[words.data], dtype=np.int32)[words.starts]
    return words, hashes, (piece[1:] == piece[:-1]) & (text_of[1:] == text_of[:-1])


def _countable(hashes: np.ndarray, follows: np.ndarray, known: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 2 words, then 3 and so on, by first word: their hashes, and whether the filter has both phrases they are made of."""
    phrases, follows_all, may = hashes, follows, np.ones(len(hashes), bool)
    for size in range(2, longest + 1):
        may = may & _has(known, phrases)
        may = may[:-1] & may[1:] & follows_all
        phrases = mix(phrases[:-1] * _NEXT ^ hashes[size - 1 :])
        follows_all = follows_all[:-1] & follows[size - 1 :]
        yield phrases, may


def _scan(now, done, singles: bool, longest: int, places: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases that the filter ``now`` lets through, but not those that ``done`` did: they have seen all shards."""
    starts = np.arange(1, places, dtype=np.uint64) * np.uint64(2**64 // places)

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        phrases, counts = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.searchsorted(phrases, starts)
        filled = np.flatnonzero(np.diff(np.concatenate([[0], cuts, [len(phrases)]])))
        blobs = [pa.array([part[place].tobytes() for place in filled], pa.binary()) for part in (np.split(phrases, cuts), np.split(counts, cuts))]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *blobs, pa.nulls(len(filled), pa.binary())], ["place", "phrases", "counts", "marks"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in small_batches(batches, AT_ONCE):
            _, hashes, follows = _read(batch)
            if singles:
                held.append(hashes)
            both = (_countable(hashes, follows, known.value, longest) for known in (now, done))
            held += [phrases[may & ~over] for (phrases, may), (_, over) in zip(*both, strict=True)]
            if sum(map(len, held)) > HELD:
                yield send(held)
                held = []
        if held:
            yield send(held)

    return scan


def _merge(step: int, least: int, width: int, places: int) -> Callable[[pa.Table], pa.Table]:
    """Adds one step's counts to those before. A mark has the step and the shard in which a phrase was first counted."""
    now = step << 8 | step % SHARDS

    def merge(table: pa.Table) -> pa.Table:
        phrases = [np.frombuffer(x, np.uint64) for x in table.column("phrases").to_pylist()]
        marks = [np.full(len(p), now, np.int16) if x is None else np.frombuffer(x, np.int16) for p, x in zip(phrases, table.column("marks").to_pylist(), strict=True)]
        every = np.concatenate(phrases)
        order = np.argsort(every, kind="stable")
        every = every[order]
        begins = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, np.int64)
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist()])
        if len(every):
            every, counts = every[begins], np.add.reduceat(counts[order], begins)
            first = np.minimum.reduceat(np.concatenate(marks)[order], begins)
        else:
            first = np.zeros(0, np.int16)
        often = counts >= least
        kept = often | (first >> 8 > step - SHARDS + 1)
        blobs = [every[kept].tobytes(), counts[kept].tobytes(), first[kept].tobytes(), _bits(every[often], width, places)]
        return pa.table([table.column("place")[:1], *(pa.array([x], pa.binary()) for x in blobs)], ["place", "phrases", "counts", "marks", "known"])

    return merge


def _filter(bits: DataFrame, width: int, places: int) -> np.ndarray:
    """The whole filter from its ranges (place and known); its size is fixed by ``width``."""
    known = np.zeros((places, (1 << width) // places // 8), np.uint8)
    for place, part in bits.select("place", "known").collect():
        known[place] = np.frombuffer(part, np.uint8)
    return known.ravel()


def _names(wanted, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes out each phrase that the filter ``wanted`` has, once a task, and counts the words of each language."""
    names = ["hash", "lang", "phrase", "n"]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in small_batches(batches, AT_ONCE):
            words, hashes, follows = _read(batch)
            langs, data, text_of = batch.column("lang"), words.data.tobytes(), words.text_of
            yield pa.RecordBatch.from_arrays([pa.nulls(len(langs), pa.int64()), langs, pa.nulls(len(langs), pa.string()), pa.array(words.counts, pa.int64())], names)
            everything = np.full(len(wanted.value), 255, np.uint8)
            sizes = [(hashes, np.ones(len(hashes), bool)), *_countable(hashes, follows, everything, longest)]
            for size, (phrases, whole) in enumerate(sizes, 1):
                at = np.flatnonzero(whole)
                at = at[_has(wanted.value, phrases[at])]
                found, first = np.unique(phrases[at], return_index=True)
                new = ~np.isin(found, seen, assume_unique=True)
                found, at = found[new], at[first[new]]
                seen = np.concatenate([seen, found])
                spans = zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist(), strict=True)
                texts = pa.array([b" ".join(data[start:end].replace(b"\t", b" ").split()) for start, end in spans], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), langs.take(pa.array(text_of[at])), texts, pa.nulls(len(at), pa.int64())], names)

    return name


def frequent_phrases(spark: SparkSession, documents: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language (lang, phrase, f), and each language's number of words (lang, n)."""
    folder = new_output_dir(spark, "text_shards")
    dealt = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text", (F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard"))
    write_table(dealt, folder, ["shard"])
    texts = spark.read.schema("lang string, text string, shard int").parquet(folder)
    text_bytes_all = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(max((text_bytes_all // 16).bit_length(), LEAST_BITS), MOST_BITS)
    places = 1 << (max(int(spark.conf.get("spark.sql.shuffle.partitions")), text_bytes_all // 6 // MEET) - 1).bit_length()
    places = min(places, 1 << (LEAST_BITS - 3))

    counts, state = Renewed(spark, "phrase_counts"), None
    nothing = np.zeros((1 << width) // 8, np.uint8)
    known, step = [nothing], 0
    while step < SHARDS or not np.array_equal(known[step], known[step - SHARDS]):
        filters = [spark.sparkContext.broadcast(x) for x in (known[step], known[step - SHARDS] if step >= SHARDS else nothing)]
        scan = _scan(*filters, step < SHARDS, longest, places)
        found = texts.filter(F.col("shard") == step % SHARDS).select("lang", "text").mapInArrow(scan, "place int, phrases binary, counts binary, marks binary")
        both = found if state is None else found.unionByName(state.drop("known"))
        merged = both.groupBy("place").applyInArrow(_merge(step, least, width, places), "place int, phrases binary, counts binary, marks binary, known binary")
        state = counts.put(merged)
        known.append(_filter(state, width, places))
        if step >= SHARDS:
            known[step - SHARDS] = nothing
        for x in filters:
            x.destroy()
        step += 1

    def at_home(shard: int) -> np.ndarray:
        """The filter of the phrases first counted in a shard: one scan of that shard finds them all."""

        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(batch.column("phrases").to_pylist(), batch.column("marks").to_pylist(), strict=True)
                parts = [_bits(np.frombuffer(p, np.uint64)[np.frombuffer(m, np.int16) & 255 == shard], width, places) for p, m in rows]
                yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(parts, pa.binary())], ["place", "known"])

        return _filter(state.select("place", "phrases", "marks").mapInArrow(bits, "place int, known binary"), width, places)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for phrases, f in zip(batch.column("phrases").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(phrases, np.int64)), pa.array(np.frombuffer(f, np.int64))], ["hash", "f"])

    scans = [
        texts.filter(F.col("shard") == shard).select("lang", "text").mapInArrow(_names(spark.sparkContext.broadcast(at_home(shard)), longest), "hash long, lang string, phrase string, n long")
        for shard in range(SHARDS)
    ]
    named = scans[0]
    for more in scans[1:]:
        named = named.unionByName(more)
    named = named.groupBy("hash", F.when(F.col("hash").isNull(), F.col("lang")).alias("of")).agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"), F.sum("n").alias("n"))
    named = stored(spark, named, "phrase_names")
    often = state.select("phrases", "counts").mapInArrow(unpack, "hash long, f long").filter(F.col("f") >= least)
    phrases = named.join(often, "hash").select("lang", "phrase", "f")
    return stored(spark, phrases, "frequent_phrases"), named.filter("hash is null").select("lang", "n")


def _words(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _held(words: Column, size: int) -> Column:
    """All phrases of ``size`` words that a longer one holds; none for others."""
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.when(F.size(words) > size, F.transform(places, lambda at: _words(words, at, F.lit(size))))


def collocations(spark: SparkSession, documents: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words, by how much more often their parts meet than by chance.

    Reads lang (null: und) and text (null: none). Texts are split at . , ; : ! ? and line ends into pieces, and those at
    spaces and tabs into words, with A-Z as a-z. A phrase that occurs a times, at least ``least``, is cut into two parts
    that occur l and r times, where that makes its score floor(1,000,000 a a / (l r)) lowest. A phrase is left out if a
    longer one that holds it, and is frequent too, occurs at least ``absorbed`` percent as often.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score. Equal scores are ranked by a, then by
    the phrase's code points. Repeated rows count as often as they occur; an empty table gives none.
    """
    phrases, totals = frequent_phrases(spark, documents, longest, least)
    words = F.split("phrase", " ")
    several = phrases.withColumns({"words": words, "size": F.size(words)}).filter("size > 1")
    cut = several.select("lang", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _words(F.col("words"), F.lit(1), F.col("k")).alias("left"), _words(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r")}
    cut = cut.withColumns({f"_{c}": x for c, x in exact.items()}).withColumn("score", F.expr("(_a * _a * 1000000) div (_l * _r)"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    inside = [_held(F.col("words"), size) for size in range(2, longest)]
    if inside:
        held = several.select("lang", "f", F.explode(F.flatten(F.array_compact(F.array(*inside)))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
        scored = scored.join(held, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
