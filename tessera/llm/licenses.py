"""Recognise documents that are a whole licence text, by looking up a canonical digest.

Two copies of a licence differ in line breaks, case, quotes, the copyright line and spelling.
All of that is normalised away before hashing, so one equality join finds every copy.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "licence_texts"
# Lines that name an owner or a title, which differ from copy to copy.  Long licences also have
# running text and list items whose lines start with "copyright" or "(c)"; these stay.
RUNNING = "notice|holder|law|owner|disclaimer|the|permission|on|interest|resulting|treaty|license|if|are|statement|or|of|and|doctrines"
OWNER_LINE = (rf"(?m)^[^\p{{L}}\n]*(?:copyright\b(?!\s*$|[-\"'”,.;)]|\s+(?:{RUNNING})s?\b)"
              r"|\(c\)(?=\s*[<\[{]|[^\n]*\b\d{4}\b)|©).*$")
# Parts of such lines that new line breaks can move into running text.
OWNER_PART = r"all\s+rights\s+reserved|<https?://fsf\.org/?>|copyright\s+\(c\)\s+\S+\s+<name\s+of\s+author>"
# The BSD licences name the owner once more.
ENDORSER = r"neither the name of .{1,100}? nor the names of"
# Many copies leave out the advice on how to apply a licence, which follows this line.
END_OF_TERMS = r"(?is)(end of terms and conditions).*"
TITLE_LINE = r"\A\s*(?:the )?[^\n]{0,40}\blicen[cs]e\b[^\n]{0,20}\n"
# Spellings that mean the same in a licence.
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized",
    "favour": "favor", "https": "http", "licence": "license", "merchantibility": "merchantability",
    "modifcation": "modification", "non infringement": "noninfringement", "organisation": "organization",
    "per cent": "percent", "sub license": "sublicense",
}


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text without title, copyright lines, case, punctuation and spelling variants."""
    out = F.regexp_replace(F.lower(text), OWNER_PART, " ")
    out = F.regexp_replace(F.regexp_replace(out, OWNER_LINE, ""), TITLE_LINE, "")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    out = F.regexp_replace(out, ENDORSER, "neither the name of the owner nor the names of")
    for variant, usual in EQUIVALENT.items():
        out = F.replace(out, F.lit(variant), F.lit(usual))
    return F.sha2(out, 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, text`` of the licences that come with the library."""
    return spark.createDataFrame([(p.stem, p.read_text()) for p in sorted(TEXTS.glob("*.txt"))],
                                 "license string, text string")


def match_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, license``, null unless the whole text is a known licence.

    ``licenses`` has the columns ``license, text``; of several names for one text the first
    counts.  Null texts and texts without a word match nothing, and repeated rows stay.
    """
    forms = F.array("text", F.regexp_replace("text", END_OF_TERMS, "$1"))
    known = (licenses.where(F.col("text").rlike(r"\p{L}")).select("license", F.explode(forms).alias("text"))
             .groupBy(canonical_digest(F.col("text")).alias("known")).agg(F.min("license").alias("license")))
    digests = docs.select(F.col(id_col).alias("id"), canonical_digest(F.col(text_col)).alias("digest"))
    return (digests.join(known, F.col("digest") == F.col("known"), "left")
            .select(F.col("id").alias(id_col), "license"))
