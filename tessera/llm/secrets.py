"""Find secrets in texts, and tell live ones from copied examples by who holds them.

Patterns propose candidates.  Spark then counts, over the whole corpus, in how many
repositories and for how many owners each candidate string occurs.  A string that many owners
hold is a widely copied example, such as a key from documentation; one that few hold looks
like a live credential.  Mixed strings without a telling context (``opaque``) are reported
only if they look live.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import free_name, stored, text_blocks

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "opaque")
CANDIDATES = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("digest", T.BinaryType())]))


def _random_looking(value: str) -> bool:
    """Lower case, upper case and digits, with at least 3.5 bits a character."""
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and len(re.findall("[0-9]", value)) > 1):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= 3.5


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``kind, start, end, secret`` of each candidate in a text, by start, then kind.

    Positions are code points, the end exclusive; the secret is the value without the name
    before it.  Matches that are too short are dropped after matching, so they still use up
    their characters.
    """
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    reach = list(accumulate((end for _, end in taken), max, initial=0))  # how far the first findings cover the text
    for m in OPAQUE.finditer(text):
        before = bisect_left(taken, (m.end(),))  # findings that start before its end
        if reach[before] <= m.start() and _random_looking(m[0]):
            found.append(("opaque", *m.span(), m[0]))
    return sorted(found, key=lambda c: (c[1], KINDS.index(c[0])))


def scan_texts(docs: DataFrame, text_col: str, keep: list[str], name: str) -> DataFrame:
    """The ``keep`` columns of every document and, in column ``name``, its candidates."""
    column = free_name([*keep, name], "text_to_scan")
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias(column))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(name, CANDIDATES)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("digest", pa.binary())]))

    def scan(batches):
        for block in text_blocks(batches, column):
            found = [[{"kind": k, "start": a, "end": b, "digest": hashlib.blake2b(s.encode(), digest_size=16).digest()}
                      for k, a, b, s in candidates(text or "")] for text in block.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(found, kind)],
                                             names=[*block.schema.names[:-1], name])

    return rows.mapInArrow(scan, schema)


def judge_candidates(scanned: DataFrame, row_col: str, found_col: str, repository_col: str, owner_col: str,
                     example_owners: int) -> DataFrame:
    """``row, findings`` of each row with candidates; each finding has the corpus-wide counts.

    Counting goes from (string, owner, repository) to (string, owner) to the string, so a string
    that a third of all texts hold is counted in many tasks.  Null repositories and owners count
    as one each.
    """
    single = scanned.where(F.size(found_col) > 0).select(
        F.col(row_col).alias("row"), F.col(repository_col).cast("string").alias("repository"),
        F.col(owner_col).cast("string").alias("owner"), F.explode(found_col).alias("c"))
    holders = (single.groupBy(F.col("c.digest").alias("digest"), "owner", "repository").agg(F.lit(1).alias("one"))
               .groupBy("digest", "owner").agg(F.count("*").alias("n"))
               .groupBy("digest").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners")))
    finding = F.struct("c.start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("c.kind")).alias("order"),
                       "c.kind", "c.end", "repositories", "owners", (F.col("owners") < example_owners).alias("live"))
    return (single.join(holders, F.col("c.digest") == F.col("digest"))
            .groupBy("row").agg(F.sort_array(F.collect_list(finding)).alias("findings")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source",
                 example_owners: int = 5) -> DataFrame:
    """``<id_col>, findings``: every document, with its secrets by position.

    A finding has ``kind``, ``start``, ``end``, the numbers of ``repositories`` and ``owners``
    that hold the same string, and ``live``: fewer than ``example_owners`` owners hold it.
    Texts that are null, empty or without secrets have an empty array; repeated rows stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(repository_col).alias("repository"),
                       F.col(owner_col).alias("owner"), F.col(text_col).alias("text"))
    scanned = stored(scan_texts(rows, "text", ["id", "repository", "owner"], "found")
                     .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    judged = judge_candidates(scanned, "row", "found", "repository", "owner", example_owners)
    with_some = scanned.where(F.size("found") > 0).select("row", "id").join(judged, "row").select("id", "findings")
    kind = with_some.schema["findings"].dataType
    without = scanned.where(F.size("found") == 0).select("id", F.array().cast(kind).alias("findings"))
    reported = F.filter("findings", lambda f: (f["kind"] != "opaque") | f["live"])
    return with_some.union(without).select(F.col("id").alias(id_col), reported.alias("findings"))


def redact_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id",
                   owner_col: str = "source", example_owners: int = 5, mask: str = "[SECRET]") -> DataFrame:
    """All documents, with every live secret replaced by ``mask``; other columns stay.

    Widely copied examples stay in the text.  Only documents with candidates are shuffled.
    """
    found, row = free_name(docs.columns, "found"), free_name(docs.columns, "row_number")
    findings = free_name(docs.columns, "findings")
    # The text passes through the scan, so that it is read once and stays with its candidates.
    scanned = stored(scan_texts(docs, text_col, docs.columns, found)
                     .withColumn(row, F.monotonically_increasing_id()), "scanned-texts")
    judged = (judge_candidates(scanned, row, found, repository_col, owner_col, example_owners)
              .select(F.col("row").alias(row), F.col("findings").alias(findings)))
    with_some = scanned.where(F.size(found) > 0).join(judged, row)

    width, place = len(docs.columns), docs.columns.index(text_col)

    def mask_all(batches):
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(place).to_pylist(), batch.column(width).to_pylist()):
                parts, at = [], 0
                for span in spans:
                    if span["live"] and span["end"] > at:
                        if span["start"] >= at:
                            parts += [text[at:span["start"]], mask]
                        at = span["end"]
                texts.append("".join([*parts, text[at:]]))
            columns = batch.columns[:width]
            columns[place] = pc.cast(pa.array(texts, pa.string()), columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:width])

    masked = with_some.select(*[F.col(f"`{c}`") for c in docs.columns], findings).mapInArrow(mask_all, docs.schema)
    untouched = scanned.where(F.size(found) == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
    return untouched.union(masked)
