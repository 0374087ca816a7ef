"""Find texts that are a known licence, whatever their case, punctuation, spelling and copyright lines.

Each text is brought to a canonical form and hashed, and the hashes are joined to those of the known texts.
A document is looked up as a whole and line by line, since notices stand on lines of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.license_texts import LICENSES
from formcast.operators.joins import join_per_fold

# What follows the word in terms, where a wrapped line can begin with it; a name follows it in a copyright line.
TERMS = r"(?:notices?|holders?|owners?|licen[sc]es?|laws?|statements?|disclaimers?|interests?|permissions?|treaty|and|or|on|in|to|is|of|the software)\b"
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[^\p{L}\n]*(?:\(c\)|©|[0-9]{4})|copyright:?[\x20\t]+(?!" + TERMS + r")\p{L}"
    r"|\(c\)[^\n]*\b(?:19|20)[0-9]{2}\b|©|all rights reserved)[^\n]*+$"
)
SAME = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("https", "http"),
]
"""Spellings that count as one: the first is replaced by the second."""


def canonical(text: Column) -> Column:
    """Lower-case words parted by single spaces, without copyright lines, in one spelling."""
    bare = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    words = F.trim(F.regexp_replace(bare, r"[^\p{L}\p{N}]++", " "))
    for variant, chosen in SAME:
        words = F.replace(words, F.lit(variant), F.lit(chosen))
    return words


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] = LICENSES) -> DataFrame:
    return spark.createDataFrame(texts, "license string, text string")


def find_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row per licence text found: doc_id, line (its number from 0; -1 for the whole text) and license.

    ``licenses`` has columns license and text. A document of one line that is a licence is listed for the
    whole text only. Null and wordless texts match nothing, and neither do known texts without words; two
    known licences with one canonical text are both listed. Other columns of ``documents`` are ignored.
    """
    digest = F.sha2(canonical(F.col("part")), 256)
    known = licenses.select("license", canonical(F.col("text")).alias("form")).filter("form != ''").select("license", F.sha2("form", 256).alias("digest")).distinct()
    lines = F.split("text", "\n")
    parts = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array("text"))
    each = documents.filter("text is not null").select("doc_id", F.posexplode(parts).alias("at", "part"))
    found = join_per_fold(each.select("doc_id", (F.col("at") - 1).alias("line"), digest.alias("digest")), known, ["digest"])
    return found.select("doc_id", "line", "license")
