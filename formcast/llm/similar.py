"""Group documents whose sets of five-word shingles are alike: an exact Jaccard join by rare-first prefixes.

If two sets are alike, each has one of its rarest shingles in common with the other's rarest; how many must be
looked at follows from the threshold. Equal sets are one from the start. The steps:

1. count how often shingles occur, in a table of fixed size: its counts only decide the order "rare first",
   so shingles that share a place cost time and no links;
2. send the rarest shingles of each set, packed per task, to where equal ones meet, and keep the shared ones;
3. compare each set with one partner: the one to which a shared shingle is least rare, which in a group of
   near copies is the copy that the others stem from. That links nearly all of a group without listing pairs;
4. compare what still shares a rare shingle across groups, as far as lengths and places allow a link.

Every pair is verified once, on whole sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from formcast.llm.components import components
from formcast.llm.words import find_words, mix, small_batches, windows
from formcast.sources.store import stored

SHINGLE = 5
SLOTS, SLICES = 1 << 20, 64
# A shingle counted more often than this is known to be shared, and its sets stay spread over all tasks.
HOT = 50_000
# Packed shingles per task where equal ones meet.
MEET = 4_000_000
_SALT = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted by hash: one for texts of under five words, none without words."""
    words = find_words(texts, lower=True)
    runs, at = windows(words, SHINGLE)
    edges = np.searchsorted(at, words.first)
    for i in range(len(texts)):
        if edges[i + 1] > edges[i]:
            yield np.unique(runs[edges[i] : edges[i + 1]])
        elif words.first[i + 1] > words.first[i]:
            whole = np.uint64(0)
            for word in words.hashes[words.first[i] : words.first[i + 1]]:
                whole = mix(np.array([whole ^ word]))[0] ^ _SALT
            yield np.array([whole])
        else:
            yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set. Among n sets, n**2 / 2**65 pairs are expected to share one by chance."""
    return int(mix(np.array([mix(shingles ^ _SALT).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64))


def _as_list(arrays: list[np.ndarray], kind: type) -> pa.Array:
    return pa.array([a.astype(kind).tobytes() for a in arrays], pa.binary())


def _sets_and_counts(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, n, key), and per task some that hold its counts of shingles by slot."""
    kind = to_arrow_type(documents.schema["doc_id"].dataType)
    names = ["doc_id", "n", "key", "slice", "counts"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in small_batches(batches):
            sizes, keys = [], []
            for shingles in shingle_sets(batch.column("text")):
                np.add.at(counts, shingles >> np.uint64(44), 1)
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(SLICES, kind), pa.nulls(SLICES, pa.int64()), pa.nulls(SLICES, pa.int64()), pa.array(range(SLICES), pa.int32()), _as_list(np.split(counts, SLICES), np.uint32)], names)

    id_type = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, n long, key long, slice int, counts binary")


def _total_counts(parts: DataFrame) -> np.ndarray:
    """Shingles per slot over all tasks, up to 65,535. The table has the same size for any corpus."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(SLOTS // SLICES, np.int64))
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                totals[number] += np.frombuffer(counts.as_buffer(), np.uint32)
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), _as_list([np.minimum(t, 65_535) for t in totals.values()], np.uint16)], ["slice", "counts"])

    total = np.zeros(SLOTS, np.uint16)
    for row in parts.repartition(SLICES, "slice").mapInArrow(add, "slice int, counts binary").collect():
        total[row["slice"] * (SLOTS // SLICES) : (row["slice"] + 1) * (SLOTS // SLICES)] = np.frombuffer(row["counts"], np.uint16)
    return total


def prefix_length(n: int, percent: int) -> int:
    """How many of its rarest shingles a set of n must share one of with any set that is alike."""
    return n - -(-n * percent // 100) + 1


def _rare_shingles(documents: DataFrame, counts: np.ndarray, percent: int, meetings: int) -> DataFrame:
    """The rarest shingles of each set, packed: one row per task and meeting place.

    A set that occurs again in the task is sent once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = set(), []
        waiting = 0
        for batch in small_batches(batches):
            for shingles in shingle_sets(batch.column("text")):
                key = set_key(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                often = shared.value[shingles >> np.uint64(44)]
                order = np.lexsort((shingles, often))[: prefix_length(len(shingles), percent)]
                # A slot counted once holds no shared shingle.
                places = np.flatnonzero(often[order] > 1)
                rare = shingles[order[places]]
                rows.append((rare, np.full(len(rare), key), np.full(len(rare), len(shingles)), places, often[order[places]] >= min(HOT, 65_535)))
                waiting += len(rare)
            if waiting > 1_000_000:
                yield from _packed(rows, meetings)
                rows, waiting = [], 0
        if waiting:
            yield from _packed(rows, meetings)

    return documents.select("text").mapInArrow(pack, "meeting int, known boolean, shingles binary, keys binary, sizes binary, places binary")


def _packed(rows: list[tuple], meetings: int) -> Iterator[pa.RecordBatch]:
    shingles, keys, sizes, places, hot = (np.concatenate(x) for x in zip(*rows, strict=True))
    # Hot shingles aren't brought together: their sets are dealt by key.
    meeting = (np.where(hot, keys.view(np.uint64), shingles) % np.uint64(meetings)).astype(np.int64) * 2 + hot
    order = np.argsort(meeting, kind="stable")
    numbers, begins = np.unique(meeting[order], return_index=True)
    cut = [np.split(x[order], begins[1:]) for x in (shingles, keys, sizes, places)]
    kinds = (np.uint64, np.int64, np.uint32, np.uint32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(numbers // 2, pa.int32()), pa.array(numbers % 2 == 1), *(_as_list(x, kind) for x, kind in zip(cut, kinds, strict=True))],
        ["meeting", "known", "shingles", "keys", "sizes", "places"],
    )


def _shared_shingles(packed: DataFrame, meetings: int) -> DataFrame:
    """Rows (shingle, key, n, place) of the packed shingles that more than one set has."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for known, *blobs in zip(*(batch.column(i) for i in range(1, 6)), strict=True):
                row = [np.frombuffer(b.as_buffer(), kind) for b, kind in zip(blobs, (np.int64, np.int64, np.uint32, np.uint32), strict=True)]
                if known.as_py():
                    yield from _posting(row)
                else:
                    rows.append(row)
        if rows:
            shingles, keys, sizes, places = (np.concatenate(x) for x in zip(*rows, strict=True))
            rows.clear()
            order = np.argsort(shingles)
            same = np.append(shingles[order][1:] == shingles[order][:-1], False)
            again = order[same | np.roll(same, 1)]
            yield from _posting([x[again] for x in (shingles, keys, sizes, places)])

    return packed.repartition(meetings, "meeting").mapInArrow(meet, "shingle long, key long, n int, place int").dropDuplicates(["shingle", "key"])


def _posting(row: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(row[0]), 100_000):
        part = [x[at : at + 100_000] for x in row]
        yield pa.RecordBatch.from_arrays([pa.array(part[0]), pa.array(part[1]), pa.array(part[2].astype(np.int32)), pa.array(part[3].astype(np.int32))], ["shingle", "key", "n", "place"])


def _possible(percent: int, n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Length and positional filters: whether sets that first meet at these places can still be alike."""
    needed = F.ceil((n + other_n) * F.lit(percent) / (100 + percent) - 1e-6)
    most = F.least(n - place, other_n - other_place)
    return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (most >= needed)


def alike(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold, by a suffix filter first: counts in 64 ranges of hashes bound the overlap."""
    needed = -(-(len(one) + len(two)) * percent // (100 + percent))
    edges = np.arange(1, 64, dtype=np.uint64) << np.uint64(58)
    bound = np.minimum(np.diff(np.searchsorted(one, edges), prepend=0, append=len(one)), np.diff(np.searchsorted(two, edges), prepend=0, append=len(two))).sum()
    if bound < needed:
        return False
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def _sets_of(documents: DataFrame, wanted: DataFrame, named: DataFrame) -> DataFrame:
    """The sorted shingles of each wanted key, read again from one document that has the set."""
    ids = named.join(wanted, "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    ids = ids.select(F.col("doc_id").alias("_id")).distinct()
    texts = documents.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.int64()), _as_list(sets, np.uint64)], ["key", "shingles"])

    return texts.mapInArrow(read, "key long, shingles binary").join(wanted, "key", "left_semi").dropDuplicates(["key"])


def _verified(spark: SparkSession, documents: DataFrame, named: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of keys (a, b) whose sets are alike."""
    if pairs.isEmpty():
        return pairs
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = stored(spark, _sets_of(documents, wanted, named), "candidate_sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(name)] for name in ("one", "two")), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([alike(x, y, percent) for x, y in both], pa.bool_()))

    one, two = (sets.select(F.col("key").alias(k), F.col("shingles").alias(name)) for k, name in (("a", "one"), ("b", "two")))
    found = pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(verify, "a long, b long")
    return stored(spark, found, "similar_pairs")


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))


def similar_documents(spark: SparkSession, documents: DataFrame, percent: int = 75) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles and component_id.

    Two texts are linked if their sets have ``percent`` percent of their union in common; words are compared
    after A-Z became a-z. component_id is the smallest doc_id that links reach, or the document's own. Texts
    that are null or have no words have no shingles and no links. Rows without a doc_id take part; their
    component_id is null if no linked row has an id. Other columns are ignored.
    """
    read = stored(spark, _sets_and_counts(documents), "shingle_sets")
    named = read.filter("slice is null").select("doc_id", "n", "key")
    counts = _total_counts(read.filter("slice is not null").select("slice", "counts"))
    total = named.agg(F.sum("n")).first()[0] or 0
    meetings = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total * (100 - percent) // 100 // MEET + 1)
    shared = stored(spark, _shared_shingles(_rare_shingles(documents, counts, percent, meetings), meetings), "shared_shingles")

    first = F.struct("place", "key", "n")
    centres = shared.groupBy("shingle").agg(F.min(first).alias("c"))
    near = shared.join(centres, "shingle").filter(F.col("key") != F.col("c.key"))
    near = near.filter(_possible(percent, F.col("n"), F.col("place"), F.col("c.n"), F.col("c.place")))
    stars = stored(spark, near.groupBy(F.col("key").alias("a")).agg(F.min("c").alias("c")).select("a", F.col("c.key").alias("b")), "star_pairs")
    links = _verified(spark, documents, named, stars, percent)
    labels = components(spark, links)

    grouped = _labelled(shared, labels)
    mixed = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    rest = stored(spark, grouped.join(mixed.select("shingle"), "shingle", "left_semi"), "unlinked_shingles")
    # The larger set of a pair looks for the smaller, which can only be found by shingles near enough to its beginning to
    # leave room for a link with a set of at least its size. Text that many sets end with thus joins none of them.
    small = rest.filter(_possible(percent, F.col("n"), F.col("place"), F.col("n"), F.col("place")))
    small = small.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("key", "n", "place", "component")))
    pairs = rest.join(small, "shingle").filter((F.col("component") != F.col("other_component")) & (F.struct("n", "key") > F.struct("other_n", "other_key")))
    pairs = pairs.filter(_possible(percent, F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place")))
    pairs = pairs.select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct()
    more = _verified(spark, documents, named, stored(spark, pairs, "pairs"), percent)
    labels = components(spark, links.unionByName(more))

    keys = _labelled(named.filter("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")), labels)
    lowest = keys.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("rows").alias("rows")).filter("rows > 1")
    names = keys.join(lowest.select("component", "component_id"), "component").select("key", "component_id", F.lit(True).alias("grouped"))
    result = named.join(names, "key", "left")
    own = F.when(F.col("grouped") & (F.col("n") > 0), F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
