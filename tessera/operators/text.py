"""Words, lines and tokens of forum posts.

Everything is a column expression or an ``explode`` followed by a grouped
count, so the counting runs as a partial (map-side) hash aggregate: a word
that holds a third of all occurrences is combined inside each task before
the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_uniform

# Characters that separate words: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"

# Anything but an ASCII letter, digit or underscore separates word tokens.
WORD_RUN = "[A-Za-z0-9_]+"

# The 28 English stop words the tokeniser drops.
STOP_WORDS = ("the", "a", "an", "of", "or", "in", "for", "by", "on", "but", "is", "not",
              "with", "as", "was", "if", "they", "are", "this", "and", "it", "have",
              "from", "at", "my", "be", "that", "to")


def with_path_parts(posts: DataFrame) -> DataFrame:
    """Add ``split`` (first path part) and ``topic`` (the parent folder)."""
    parts = F.split(F.col("path"), "/")
    return posts.withColumn("split", F.get(parts, 0)).withColumn("topic", F.get(parts, 1))


def text_lines(text: Column) -> Column:
    """Lines of a text: a final newline ends the last line; an empty text has none."""
    parts = F.split(text, "\n", -1)
    trimmed = F.when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(trimmed)


def words(text: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda w: w != "")


def word_count(posts: DataFrame) -> DataFrame:
    return (posts.select(F.explode(words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def line_audit(posts: DataFrame, keys: tuple[str, ...] = ("one", "two")) -> DataFrame:
    """Lines, lines equal to a watched key, and their sum, in one aggregate."""
    lines = text_lines(F.col("text"))
    if keys:
        key_array = F.array(*[F.lit(k) for k in keys])
        matched = F.size(F.filter(lines, lambda line: F.array_contains(key_array, line)))
    else:
        matched = F.lit(0)
    agg = posts.agg(F.sum(F.size(lines)).alias("lines"), F.sum(matched).alias("matches"))
    lines_col = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    matches_col = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return agg.select(lines_col.alias("lines"), matches_col.alias("matches"),
                      (lines_col + matches_col).alias("total"))


def top_k(counts: DataFrame, item: str, k: int, ascending: bool = False) -> DataFrame:
    """The k items with the largest (or smallest) n, ties to the smaller item, with a rank.

    ``orderBy`` + ``limit`` plans as a take-ordered (per-task top-k, then a
    merge of k rows per task); the rank window runs over those k rows only.
    """
    n_order = F.asc("n") if ascending else F.desc("n")
    best = counts.orderBy(n_order, F.asc(item)).limit(k)
    rank = F.row_number().over(Window.orderBy(n_order, F.asc(item)))
    return best.select(rank.cast("int").alias("rank"), item, "n")


def word_tokens(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscore, in order.

    Runs are found before lower-casing, so a non-ASCII letter whose lower
    case is ASCII still separates tokens.  Finding the runs takes an eighth of
    the time of splitting at everything else.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_RUN), F.lit(0)), lambda t: F.lower(t))


def without_digits(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: ~t.rlike("[0-9]"))


def without_stop_words(tokens: Column, stop_words=STOP_WORDS) -> Column:
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, t))


def without_short(tokens: Column, min_len: int = 2) -> Column:
    return F.filter(tokens, lambda t: F.length(t) >= min_len)


def space_tokens(text: Column, lower: bool = True) -> Column:
    """Pieces between single spaces; newlines stay inside pieces; empty pieces dropped."""
    source = F.lower(text) if lower else text
    return F.filter(F.split(source, " ", -1), lambda t: t != "")


def token_counts(posts: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Total occurrences of each digit-free word token."""
    tokens = tokens if tokens is not None else without_digits(word_tokens(F.col("text")))
    return (posts.select(F.explode(tokens).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def rare_tokens(train_posts: DataFrame, min_count: int = 2) -> DataFrame:
    """Digit-free word tokens seen fewer than ``min_count`` times in the training posts."""
    return token_counts(train_posts).where(F.col("n") < min_count)


def distinct_count(posts: DataFrame, tokens: Column) -> DataFrame:
    return posts.select(F.explode(tokens).alias("token")).distinct().agg(
        F.count(F.lit(1)).alias("n"))


def tokenize(posts: DataFrame, rare: DataFrame) -> DataFrame:
    """Cleaned token sequence of every post, order and repeats kept.

    Digit, stop-word and short-token filters are per-row array filters.  Rare tokens are a
    table that grows with the corpus: each post's distinct tokens are joined with it, and the
    few that are found are filtered from the post's own array.  So a frequent token is shuffled
    once per post, and a post that loses every token keeps its row, with an empty array.  Posts
    are joined as texts and split afterwards, as arrays of tokens take several times the memory.
    """
    none = F.array().cast("array<string>")
    cleaned = without_short(without_stop_words(without_digits(word_tokens(F.col("text")))))
    found = (posts.select("path", F.explode(F.array_distinct(cleaned)).alias("token"))
             .join(rare.select("token"), "token").groupBy("path").agg(F.collect_list("token").alias("dropped")))
    dropped = F.coalesce("dropped", none)
    kept = F.filter(F.coalesce(cleaned, none), lambda t: ~F.array_contains(dropped, t))
    return with_path_parts(posts.select("path", "text").join(found, "path", "left")).select(
        "path", "topic", "split", kept.alias("tokens"))


def poisson_thresholds(mean: float, tail: float = 1e-15) -> list[float]:
    """Cumulative Poisson probabilities P(K <= j) for j = 0, 1, ... until the tail is negligible."""
    if not 0 <= mean <= 100:
        raise ValueError("the mean number of copies must be between 0 and 100")
    cdf, term, j, out = 0.0, math.exp(-mean), 0, []
    while True:
        cdf += term
        out.append(cdf)
        if 1.0 - cdf < tail or j > mean and term < tail:
            return out
        j += 1
        term *= mean / j


def poisson_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Sample with replacement: each row appears K ~ Poisson(fraction) times.

    K is drawn by inverting the Poisson distribution at a uniform number from
    MD5(seed:key), so the sample depends only on the keys and the seed, not
    on partitioning.
    """
    u = keyed_uniform(seed, F.col(key))
    copies = F.lit(0)
    for threshold in poisson_thresholds(fraction):
        copies = copies + F.when(u >= F.lit(threshold), 1).otherwise(0)
    with_k = df.withColumn("_k", copies)
    return (with_k.where(F.col("_k") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_k"))))
            .drop("_k", "_copy"))
