"""Near-duplicate documents by Order MinHash, checked by aligning the texts.

A document is the sequence of its five-word shingles, each labelled with how often it has
occurred before.  Every sketch picks the few labelled shingles with the smallest hashes and
keeps them in text order, so two texts share a sketch only if they share these shingles in the
same order: the more edits between them, the less likely.  All texts that share a sketch are
compared: those with enough common shingles by a banded alignment of the two shingle sequences.
Confirmed links are joined to groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import free_name, stored, temporary_tables, text_blocks

SHINGLE = 5
SKETCHES = 20
PICKED = 4
TASK_TEXTS = 4096
TASK_BYTES = 8 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """A hash for each run of five words, in order; a shorter text is one shingle, an empty one none."""
    import xxhash
    words = text.encode().split()
    if not words:
        return np.empty(0, np.uint64)
    words += [b""] * (SHINGLE - len(words))
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        out = _mixed(out + one[k:k + n] + ODD)
    return out


def label_occurrences(values: np.ndarray) -> np.ndarray:
    """Make repeated values distinct by the number of equal ones before them."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return values
    place = np.arange(len(values))
    before = np.empty(len(values), np.uint64)
    before[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return _mixed(values + before * ODD)


def order_minhash(values: np.ndarray) -> np.ndarray:
    """The sketches of a shingle sequence, one 64-bit value each."""
    labelled = label_occurrences(values)
    if len(labelled) < PICKED:
        labelled = np.concatenate([labelled, np.arange(PICKED - len(labelled), dtype=np.uint64)])
    codes = _mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * ODD)
    picked = np.empty((SKETCHES, PICKED), np.int64)
    for i, seed in enumerate(codes):
        keys = (labelled ^ seed) * ODD
        keys ^= keys >> np.uint64(32)
        picked[i] = np.argpartition(keys, PICKED - 1)[:PICKED]
    picked.sort(axis=1)
    for column in labelled[picked].T:
        codes = _mixed(codes + column)
    return codes


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Aligned shingles over all shingles of both texts; 0 if it is below ``threshold``.

    The longest common subsequence is taken within a band around the diagonal.  The band is as
    wide as any alignment that reaches the threshold can need, so it never changes a verdict.
    Rows of the alignment are bit vectors.
    """
    total = len(a) + len(b)
    need = threshold * total / (1 + threshold)
    if min(len(a), len(b)) < need - 1e-9 or not total:
        return 0.0
    lead = int(np.argmin(np.append(a[:min(len(a), len(b))] == b[:min(len(a), len(b))], False)))
    a, b = a[lead:], b[lead:]
    short = min(len(a), len(b))
    tail = int(np.argmin(np.append(a[len(a) - short:][::-1] == b[len(b) - short:][::-1], False)))
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    common = lead + tail
    if len(a) and len(b):
        shared = np.isin(b, a)
        if common + int(shared.sum()) < need - 1e-9:
            return 0.0
        where: dict[int, int] = {}
        for i, value in enumerate(a.tolist()):
            where[value] = where.get(value, 0) | 1 << i
        width = int(total - 2 * need) + 1
        full = (1 << len(a)) - 1
        row = full
        for j in np.flatnonzero(shared).tolist():
            low = max(j - width, 0)
            match = where[int(b[j])] & ((1 << 2 * width + 1) - 1) << low
            step = row & match
            row = (row + step | row - step) & full
        common += len(a) - row.bit_count()
    similarity = common / (total - common)
    return similarity if similarity >= threshold - 1e-9 else 0.0


def sketch_texts(rows: DataFrame) -> DataFrame:
    """``row, digest, size, sketches`` of ``row, text``; a text without words has no sketches.

    The digest is the same for equal texts.
    """
    def sketch(batches):
        for block in text_blocks(batches, "text"):
            found = [shingles(text or "") for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), block.column("digest"), block.column("size"), pa.array([order_minhash(s).view(np.int64) if len(s) else [] for s in found],
                                               pa.list_(pa.int64()))], names=["row", "digest", "size", "sketches"])

    return (rows.select("row", F.unhex(F.md5("text")).alias("digest"),
                        F.octet_length("text").cast("long").alias("size"), "text")
            .mapInArrow(sketch, "row long, digest binary, size long, sketches array<long>"))


def join_alike(texts: list[np.ndarray], parts: np.ndarray, threshold: float) -> np.ndarray:
    """For each shingle sequence the place of the first one that links of ``threshold`` connect it to.

    If there are two ``parts``, only sequences of different parts are compared.  Aligned shingles are
    common ones, so only pairs with enough common shingles are aligned, and of these only pairs that
    are not yet connected.
    """
    sizes, root, across = np.array([len(t) for t in texts]), np.arange(len(texts)), parts.min() != parts.max()
    values, owner = np.concatenate([label_occurrences(t) for t in texts]), np.repeat(root, sizes)
    order = np.argsort(values, kind="stable")  # texts with a common shingle stand together, earlier ones first
    ranked, owner = values[order], owner[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    place, first = np.empty((2, len(values)), np.int64)
    place[order] = np.arange(len(values))
    first[order] = np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    ends = np.cumsum(sizes)
    for i in range(1, len(texts)):
        own = slice(ends[i] - sizes[i], ends[i])
        earlier = place[own] - first[own]
        at = np.repeat(first[own] - np.cumsum(earlier) + earlier, earlier) + np.arange(earlier.sum())
        common = np.bincount(owner[at], minlength=i)[:i]
        possible = (common >= threshold * (sizes[:i] + sizes[i]) / (1 + threshold) - 1e-9) & (root[:i] != root[i])
        if across:
            possible &= parts[:i] != parts[i]
        found = np.flatnonzero(possible)
        for j in found[np.argsort(-common[found], kind="stable")]:
            if root[i] != root[j] and aligned_similarity(texts[i], texts[j], threshold):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


def link_texts(tasks: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: links that connect the alike texts of each task of ``by_key, unit, low, high, part, row, text``."""
    task = ["by_key", "unit", "low", "high"]

    def link(batches):
        last, rows, parts, texts = None, [], [], []

        def links():
            root = join_alike(texts, np.array(parts), threshold) if len(texts) > 1 else np.arange(len(texts))
            a = np.array(rows, np.int64)
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(a[root[linked]])], names=["a", "b"])

        for block in text_blocks(batches, "text"):
            found = []
            for *key, part, row, text in zip(*(column.to_pylist() for column in block.columns)):
                if key != last:
                    found.append(links())
                    last, rows, parts, texts = key, [], [], []
                rows.append(row)
                parts.append(part)
                texts.append(shingles(text))
            yield from (f for f in found if f.num_rows)
        yield links()

    return (tasks.select(*task, "part", "row", "text").repartition(*task).sortWithinPartitions(*task, "row")
            .mapInArrow(link, "a long, b long"))


def keep_rows(table: DataFrame, wanted: DataFrame, row: str = "row") -> DataFrame:
    """The rows of ``table`` whose number is in ``wanted``, found where they are: no text is shuffled.

    Numbers come from ``monotonically_increasing_id``, so they are dense.  Every 64 neighbours share
    one bit mask, and all masks together are small enough for every task.
    """
    group, place = F.shiftright(row, 6), F.col(row).bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    masks = wanted.groupBy(group.alias("_group")).agg(F.bit_or(mask).alias("_mask"))
    return (table.join(F.broadcast(masks), group == F.col("_group")).where(F.getbit("_mask", place) == 1)
            .select(*[table[f"`{c}`"] for c in table.columns]))


def find_groups(sketched: DataFrame, texts: DataFrame, threshold: float,
                store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``row, root`` of the linked rows of ``row, size, sketches``, by their ``texts``, as :func:`connect` gives them.

    Any two texts with a common sketch are compared, unless others connect them already.  Texts that
    sketches connect are a family, and a family is compared in one task.  A large one is cut into parts
    with a task for every two of them, or compared sketch by sketch if fewer texts have to travel then.
    ``store`` writes the tables in between.
    """
    everyone = Window.partitionBy("key")
    shared = store(sketched.select("row", "size", F.explode("sketches").alias("key"))
                   .select("*", F.min("row").over(everyone).alias("first"), F.max("row").over(everyone).alias("last"))
                   .where("first < last").drop("last"), "shared-sketches")
    families = connect(shared.where("row != first").select(F.col("row").alias("a"), F.col("first").alias("b")), store)
    members = store(shared.select("row", "size").distinct().join(families, "row", "left")
                    .select("row", "size", F.coalesce("root", "row").alias("unit")), "families")
    parts = F.ceil(F.greatest(F.sum("size") / TASK_BYTES, F.count("*") / TASK_TEXTS)).cast("int").alias("parts")
    whole = store(members.groupBy("unit").agg(parts, F.count("*").alias("n")), "family-sizes")
    large = members.join(whole.where("parts > 1").select("unit"), "unit").select("row", F.col("unit").alias("family"))
    keys = store(shared.join(large, "row").groupBy("key", "family").agg(parts, F.count("*").alias("n")), "large-families")
    by_key = (keys.groupBy("family").agg(F.sum(F.col("n") * F.col("parts")).alias("moved"))
              .join(whole.withColumnRenamed("unit", "family"), "family").where(F.col("moved") < F.col("n") * F.col("parts"))
              .select("family"))
    units = (members.join(whole.join(by_key, whole["unit"] == by_key["family"], "left_anti").select("unit", "parts"), "unit")
             .select("row", F.lit(False).alias("by_key"), "unit", "parts")
             .union(shared.join(keys.join(by_key, "family", "left_semi").select("key", "parts"), "key")
                    .select("row", F.lit(True), "key", "parts").distinct()))
    part = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")
    tasks = (units.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("row", "by_key", "unit", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    compared = keep_rows(texts.select("row", "text"), members)
    return connect(link_texts(tasks.join(compared, "row"), threshold), store)


def connect(links: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``row, root``: the smallest row of each group of linked rows, for all but the roots.

    Every round links the neighbours of a row to the smallest of them, first the larger ones,
    then the smaller; groups become stars in a number of rounds that grows with the logarithm
    of their diameter.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.where("m < a").select("a", F.col("m").alias("b"))
        wide = store(larger.union(own).where("a != b").distinct(), "links")
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        smaller = wide.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = store(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        rows = after.agg(F.count("*"), F.countDistinct("a")).first()
        roots_linked = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        if rows[0] == rows[1] and roots_linked:
            return after.select(F.col("a").alias("row"), F.col("b").alias("root"))
        edges = after


def group_rows(numbered: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``row, root`` of every row of ``row, text``: rows with one root are near-duplicates.

    Equal texts are one text from the start.  Texts without words are equal to nothing.
    """
    with temporary_tables(numbered.sparkSession) as store:
        sketched = store(sketch_texts(numbered).where(F.size("sketches") > 0), "sketches")
        # Only repeated texts are listed: they are far fewer, so sketches needn't be shuffled to leave them out.
        repeated = store(sketched.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                         .where("n > 1").select("digest", "first"), "repeated-texts")
        copies = store(sketched.select("row", "digest").join(repeated, "digest").where("row != first")
                       .select("row", "first"), "copies")
        distinct = sketched.join(copies.select("row"), "row", "left_anti")
        roots = find_groups(distinct.select("row", "size", "sketches"), numbered, threshold, store)
        return stored(numbered.select("row").join(copies, "row", "left")
                      .select("row", F.coalesce("first", "row").alias("first"))
                      .join(roots.select(F.col("row").alias("first"), "root"), "first", "left")
                      .select("row", F.coalesce("root", "first").alias("root")), "groups")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = 0.8) -> DataFrame:
    """One row per document: ``<id_col>, class_id, class_size``.

    ``class_id`` is the smallest id of the document's group of exact and near copies: those
    connected by links of at least ``threshold``, the aligned share of all five-word shingles
    of both texts.  A null or empty text is a group of its own, and so is each text that nothing
    resembles.  Repeated rows are copies of one another.
    """
    numbered = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                  F.monotonically_increasing_id().alias("row")), "texts")
    members = stored(numbered.select("row", "id").join(group_rows(numbered, threshold), "row"), "members")
    # Stored, so that the join below can split a group that holds much of the corpus.
    classes = stored(members.groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")),
                     "classes")
    return members.join(classes, "root").select(F.col("id").alias(id_col), "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One document of each group of exact and near copies, with all its columns."""
    row = free_name(docs.columns, "row_number")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    groups = group_rows(numbered.select(F.col(row).alias("row"), F.col(text_col).alias("text")), threshold)
    kept = groups.where("row = root").select(F.col("row").alias(row))
    return keep_rows(numbered, kept, row).select(*[F.col(f"`{c}`") for c in docs.columns])
