"""Remove lines that repeat an earlier line of the corpus, also when a few words were changed, added or left out.

Equal lines are found by hash. For lines that differ in one word, every way to leave out one word is a
variant; two lines within one edit have an equal variant. A variant's key is a sum of hashes of the words
left, so a line of n words has its 2 n + 1 keys in time n. Only lines that share nearly their first or last
half with another line can have such a partner, and only those get keys.

Long lines may differ in more words, about one in 25 to 50. Leaving out every choice of k words would give far too many
variants, so whole groups of words are left out: words are dealt into 2 k + 1 groups by their hashes, and a variant is
what stays when all groups but one are left out. An edit touches two groups at most, so lines within k edits have an
equal variant. The edit distance in words is then worked out.

No pairs are listed: a line goes if an earlier line has the same variant, so the earliest line of each
variant is enough, and it is found by an aggregate that combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.sources.store import stored

BLANK = r"[\x20\x09\x0B-\x0D]+"
LINE = ["line", "line2"]
# Lines whose lengths differ by up to this factor share a length class, or are in neighbouring ones.
CLASS = 1.25
# Lines of so many words or more may differ in several words, but in no more than MOST_EDITS.
LONG = 50
MOST_EDITS = 64
# A line takes part in the search for hot lines' copies apart from the others if it makes up more than 1 / HOT_SHARE of all.
HOT_SHARE = 5000


def single_spaced(text: Column) -> Column:
    """``text`` with one space between the words of a line and none at its ends. Lines keep their numbers."""
    odd = text.startswith(" ") | text.endswith(" ")
    for part in ("  ", " \n", "\n ", "\t", "\x0b", "\f", "\r"):
        odd = odd | text.contains(part)
    return F.when(odd, F.trim(F.regexp_replace(F.regexp_replace(text, BLANK, " "), " ?\n ?", "\n"))).otherwise(text)


def _class(size: Column, below: int = 0) -> Column:
    """The lower bound of the class of sizes that ``size`` is in, or of one ``below`` it."""
    return F.pow(F.lit(CLASS), F.floor(F.log(size) / F.log(F.lit(CLASS)) + 1e-9) - below)


def _word_ends(text: Column, n: Column) -> Column:
    """Hashes of the first and the last words, nearly half of them, for a line of ``n`` words and for one of a word less.

    Of two lines within one edit, the words before or after it are half of the shorter line.
    """
    hashes = []
    for words in (n, n - 1):
        size = F.floor(_class(words / 2)).cast("int")
        hashes += [F.xxhash64(size, F.call_function("substring_index", text, F.lit(" "), size)), F.xxhash64(-size, F.call_function("substring_index", text, F.lit(" "), -size))]
    return F.array_distinct(F.array(*hashes))


def _character_ends(text: Column) -> Column:
    """Hashes of the first and the last characters, as many as belong to the line's length class and to the one below.

    If the word that differs takes up to a fifth of the line, four fifths are equal, so at least two fifths
    are at one end.
    """
    hashes = []
    for below in (0, 1):
        size = F.floor(0.38 * _class(F.length(text), below)).cast("int")
        hashes += [F.xxhash64(size, F.substr(text, F.lit(1), size)), F.xxhash64(-size, F.substr(text, -size, size))]
    return F.array(*hashes)


def _n_words(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def edit_bound(n: Column) -> Column:
    """How many words may differ in a long line of ``n`` words: 2 below 100, 4 below 200, 8 below 400 and so on."""
    doublings = F.length(F.bin(F.floor(n / LONG)))
    return F.least(F.pow(F.lit(2), doublings), F.lit(MOST_EDITS)).cast("int")


def document_lines(documents: DataFrame, min_words: int, min_chars: int, near_words: int, near_chars: int) -> DataFrame:
    """One slim row per line of at least ``min_words`` words or ``min_chars`` characters: its place, its hashes and those of its ends."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    text = F.col("text")
    n = _n_words(text)
    few = F.when((F.length(text) >= near_chars) & (n <= near_words), _character_ends(text))
    ends = F.when(n > near_words, _word_ends(text, n)).when(n == near_words, F.concat(_word_ends(text, n), F.coalesce(few, F.array().cast("array<bigint>")))).otherwise(few)
    return lines.filter((F.length(text) >= min_chars) | (n >= min_words)).select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "at").alias("place"),
        F.xxhash64("text").alias("line"),
        F.hash("text").alias("line2"),
        F.when(n < LONG, ends).alias("ends"),
    )


def _several(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key belongs to more than one line."""
    lines = rows.groupBy(key).agg(F.min("line").alias("low"), F.max("line").alias("high")).filter("low != high")
    return rows.join(lines.select(key), key, "left_semi")


def _neighbours(i: Column, j: Column) -> Column:
    """A hash of the words numbered i and j, of 40 bits, so that sums of millions stay within a long."""
    return F.shiftright(F.xxhash64(F.get(F.col("words"), i), F.get(F.col("words"), j)), 24)


def _total(numbers: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda x, y: x + y)


def _variants(lines: DataFrame) -> DataFrame:
    """Keys of all variants of each line (columns line and words).

    ``kind`` is 0 with a word left open, 1 with a word left out, 2 for the whole line. Kind 0 meets its own,
    and a line without a word meets one that never had it. The key sums up hashes of what stands where
    (kind 0) or of neighbours (kinds 1 and 2), so each one follows from the whole line's in one step.
    """
    n = F.size("words")
    placed = F.transform("words", lambda w, i: F.shiftright(F.xxhash64(i, w), 24))
    pairs = F.transform(F.sequence(F.lit(0), n), lambda i: _neighbours(i - 1, i))
    rows = lines.select("line", "words", placed.alias("placed"), pairs.alias("pairs"))
    rows = rows.select("*", _total("placed").alias("all_placed"), _total("pairs").alias("all_pairs"))
    opened = F.transform("placed", lambda own, i: F.struct(F.xxhash64(F.lit(0), n, i, F.col("all_placed") - own).alias("key"), F.lit(0).alias("kind")))
    without = F.transform(
        "words",
        lambda w, i: F.struct(F.xxhash64(F.lit(1), n - 1, F.col("all_pairs") - F.get("pairs", i) - F.get("pairs", i + 1) + _neighbours(i - 1, i + 1)).alias("key"), F.lit(1).alias("kind")),
    )
    whole = F.array(F.struct(F.xxhash64(F.lit(1), n, F.col("all_pairs")).alias("key"), F.lit(2).alias("kind")))
    return rows.select("line", F.inline(F.concat(opened, without, whole)))


def _one_edit(a: str, b: str) -> Column:
    """Whether two arrays of words differ by at most one word changed, added or left out."""
    a, b = F.col(a), F.col(b)
    shorter = F.least(F.size(a), F.size(b))
    first = F.array_position(F.zip_with(F.slice(a, F.lit(1), shorter), F.slice(b, F.lit(1), shorter), lambda x, y: x == y), F.lit(False)).cast("int")
    i = F.when(first == 0, shorter + 1).otherwise(first)

    def rest(x: Column, start: Column) -> Column:
        return F.slice(x, start, F.greatest(F.size(x) - start + 1, F.lit(0)))

    return (
        F.when(F.size(a) == F.size(b), rest(a, i + 1) == rest(b, i + 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, i + 1) == rest(b, i))
        .when(F.size(a) + 1 == F.size(b), rest(a, i) == rest(b, i + 1))
        .otherwise(False)
    )


def _long_variants(documents: DataFrame) -> DataFrame:
    """Keys of long lines (line, key): one for each group of words that may be all that is left of a line.

    The number of groups depends on the number of words, so a line also gets the keys of the longest lines within its bound.
    """
    text, bound = F.col("text"), F.col("bound")
    lines = documents.select(F.monotonically_increasing_id().alias("row"), F.posexplode(F.split("text", "\n")).alias("at", "text"))
    lines = lines.withColumn("n", _n_words(text)).filter(F.col("n") >= LONG - 2)
    bounds = F.array_distinct(F.array(edit_bound(F.col("n")), edit_bound(F.col("n") + edit_bound(F.col("n")))))
    lines = lines.select("row", "at", F.xxhash64(text).alias("line"), F.explode(bounds).alias("bound"), "text")
    words = lines.select("row", "at", "line", "bound", F.explode(F.split("text", " ")).alias("word"))
    words = words.select("row", "at", "line", "bound", F.xxhash64("word").alias("word"))
    group = F.col("word").bitwiseAND(F.lit((1 << 24) - 1)) % (2 * bound + 1)
    groups = words.groupBy("row", "at", "line", "bound", group.alias("group")).agg(F.sum(F.shiftright("word", 24)).alias("words"))
    return groups.select("line", F.xxhash64("bound", "group", "words").alias("key")).distinct()


def _long_pairs(spark: SparkSession, documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """Long lines (line) and the earliest line (of) of each of their variants."""
    shared = _several(stored(spark, _long_variants(documents), "long_line_variants"), "key")
    met = stored(spark, shared, "shared_long_variants").join(firsts.select("line", "place"), "line")
    earliest = met.groupBy("key").agg(F.min(F.struct("place", "line")).alias("first"))
    later = met.join(earliest, "key").filter((F.col("first.place") < F.col("place")) & (F.col("first.line") != F.col("line")))
    return stored(spark, later.select("line", F.col("first.line").alias("of")).distinct(), "long_line_pairs")


def _one_sign_a_word(words: Column) -> Column:
    """A string with one character for each word, chosen by the word's hash from 20,000, so that edits of words are edits of characters."""
    signs = F.transform(words, lambda w: F.hex(F.lit(0x4E00) + F.pmod(F.xxhash64(w), F.lit(20_000))))
    return F.decode(F.unhex(F.array_join(signs, "")), "UTF-16BE")


def near_repeats(spark: SparkSession, documents: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Lines (line, line2) for which an earlier, different line is one word away, or for long lines a few words.

    Words in ``documents`` are parted by single spaces. ``firsts`` has the place at which each line comes first.
    """
    pairs = _long_pairs(spark, documents, firsts)
    ends = lines.filter("ends is not null").select(*LINE, F.explode("ends").alias("end"))
    some = _several(ends, "end").select("line").union(pairs.select(F.explode(F.array("line", "of")).alias("line"))).distinct()
    some = firsts.join(some, "line", "left_semi").filter("place.doc_id is not null")
    wanted = some.groupBy("place.doc_id").agg(F.collect_set(F.struct(*LINE, "place")).alias("firsts"))
    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    found = texts.select(F.split("text", "\n").alias("lines"), F.explode("firsts").alias("first"))
    text = F.get(F.col("lines"), F.col("first.place.at"))
    found = found.filter(F.xxhash64(text) == F.col("first.line")).select("first.*", F.split(text, " ").alias("words"))
    known = stored(spark, found.dropDuplicates(["line"]), "lines_with_partners")
    return _one_word_away(spark, known.filter(F.size("words") < LONG)).union(_few_words_away(known, pairs)).distinct()


def _few_words_away(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lines of ``pairs`` whose edit distance in words from their partner is within the bound of the longer line."""
    one = known.select(*LINE, _one_sign_a_word(F.col("words")).alias("signs"))
    two = one.select(F.col("line").alias("of"), F.col("signs").alias("of_signs"))
    longer = F.greatest(F.length("signs"), F.length("of_signs"))
    distance = F.call_function("levenshtein", F.col("signs"), F.col("of_signs"), edit_bound(longer))
    return pairs.join(one, "line").join(two, "of").filter((longer >= LONG) & (distance >= 0)).select(*LINE)


def _one_word_away(spark: SparkSession, known: DataFrame) -> DataFrame:
    """Those of the lines ``known`` that are one word away from an earlier one."""
    met = stored(spark, _several(stored(spark, _variants(known), "line_variants"), "key"), "shared_variants").join(known.select(*LINE, "place"), "line")
    earliest = met.groupBy("key", "kind").agg(F.min(F.struct("place", "line")).alias("first"))
    partner = earliest.select("key", F.element_at(F.array(F.lit(0), F.lit(2), F.lit(1)), F.col("kind") + 1).alias("kind"), "first")
    later = met.join(partner, ["key", "kind"]).filter(F.col("first.place") < F.col("place"))
    later = later.select(*LINE, F.col("first.line").alias("of")).distinct()
    one, two = known.select("line", "words"), known.select(F.col("line").alias("of"), F.col("words").alias("of_words"))
    return later.join(one, "line").join(two, "of").filter(_one_edit("words", "of_words")).select(*LINE)


def repeated_lines(spark: SparkSession, documents: DataFrame, min_words: int, min_chars: int, near_words: int, near_chars: int) -> DataFrame:
    """Per document with such lines, the numbers (from 0) of the lines that repeat an earlier one."""
    documents = documents.select("doc_id", single_spaced(F.col("text")).alias("text"))
    lines = stored(spark, document_lines(documents, min_words, min_chars, near_words, near_chars), "document_lines")
    firsts = stored(spark, lines.groupBy(*LINE).agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("times")), "distinct_lines")
    near = near_repeats(spark, documents, lines, firsts).withColumn("near", F.lit(True))
    known = firsts.select(*LINE, F.col("place").alias("first"), "times").join(near, LINE, "left").filter("times > 1 or near")
    known = stored(spark, known, "repeated_lines")
    # All copies of a very common line would meet in one task. There are fewer than HOT_SHARE such lines, so they are sent to the copies.
    often = F.col("times") > lines.count() / HOT_SHARE
    hot, places = F.broadcast(known.filter(often)), lines.select(*LINE, "place")
    met = places.join(hot, LINE).unionByName(places.join(hot.select(*LINE), LINE, "left_anti").join(known.filter(~often), LINE))
    gone = met.filter(F.col("near").isNotNull() | (F.col("place") > F.col("first")))
    return gone.groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.array_sort(F.collect_set("place.at")).alias("repeats"))


def dedup_lines(spark: SparkSession, documents: DataFrame, min_words: int = 3, min_chars: int = 15, near_words: int = 10, near_chars: int = 80) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and columns n_lines and n_removed added.

    The order of lines is that of (doc_id, line number), and white space only parts words. A line goes if an
    earlier one has the same words or, from ``near_words`` words on, all but one of them in place. From 50 words on
    two words may differ, from 100 on four, and so on with each doubling (``edit_bound``), up to 64. Lines of
    fewer words but ``near_chars`` characters also go if the word that differs takes up to a fifth of the line.
    Lines under both ``min_words`` words and ``min_chars`` characters always stay. Other columns pass through
    unless they have one of the two new names. Null texts stay null.
    Documents without an id are compared with the others but keep their lines, as do rows that repeat both
    id and text; rows with one id and different texts count as one document.
    """
    repeats = repeated_lines(spark, documents.select("doc_id", "text"), min_words, min_chars, near_words, near_chars)
    kept_columns = [c for c in documents.columns if c.lower() not in ("n_lines", "n_removed", "repeats")]
    joined = documents.select(*(F.col(f"`{c}`") for c in kept_columns)).join(repeats, "doc_id", "left")
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeats"))
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(F.col("_lines"), i)), "\n"))
    joined = joined.withColumn("_lines", lines)
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in kept_columns),
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeats"), F.lit(0)).alias("n_removed"),
    )
