"""Property tests: word counts and word tokens against plain Python on random text."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import text as X

ALPHABET = st.sampled_from(list("ab_AZ09 \t\n\r\x0b\x0c.,;éÜß-'") + ["İ", "K"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=6)


def python_words(texts):
    out = Counter()
    for t in texts:
        for line in t.split("\n"):
            out.update(w for w in re.split(r"[ \t\r\x0b\x0c]+", line) if w)
    return out


def python_tokens(texts):
    out = Counter()
    for t in texts:
        for piece in re.split(r"[^A-Za-z0-9_]+", t):
            if piece and not re.search(r"[0-9]", piece):
                out[piece.lower()] += 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_words_and_tokens_match_python(spark, texts):
    posts = spark.createDataFrame([(f"b/t/{i}", t) for i, t in enumerate(texts)], "path string, text string")
    words = {r["word"]: r["n"] for r in X.word_count(posts).collect()}
    assert words == dict(python_words(texts))
    tokens = {r["token"]: r["n"] for r in X.token_counts(posts).collect()}
    assert tokens == dict(python_tokens(texts))


LINE_PARTS = st.sampled_from(["ann", " bob ", "", "Case", "case", "\"A", " B\"", "1.50", "2.000", "3.001",
                              "-1.00", "-0.00", "+4", "n/a", "7.", ".5", "12", "\t9.99 "])
LINES = st.lists(st.lists(LINE_PARTS, min_size=1, max_size=4).map(",".join), min_size=1, max_size=8)


def python_purchase(line):
    from decimal import Decimal
    parts = line.split(",")
    if len(parts) != 3:
        return None
    user, product, price = (p.strip(" \t\n\r\x0c\x0b") for p in parts)
    if not user or not product:
        return None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", price):
        return None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2}0*)?", price):
        return None
    value = Decimal(price).quantize(Decimal("0.01"))
    if value < 0:
        return None
    return user, product, value


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_purchase_validation_matches_python(spark, lines):
    from datetime import datetime

    from tessera.operators import purchases as P
    feed = spark.createDataFrame([(i, datetime(2026, 5, 4), x) for i, x in enumerate(lines)],
                                 "seq long, received_at timestamp, line string")
    got = {r["seq"]: (r["user"], r["product"], r["price"]) if r["reason"] is None else None
           for r in P.parse_purchase_lines(feed).collect()}
    assert got == {i: python_purchase(x) for i, x in enumerate(lines)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=10_000))
def test_running_totals_match_numpy(spark, values, parts, seed):
    import numpy as np

    from tessera.operators.numbering import running_totals
    order = np.random.default_rng(seed).permutation(len(values))
    df = spark.createDataFrame([(int(k), int(v)) for k, v in zip(order, values)], "k long, v long")
    got = {r["k"]: r["cum_v"] for r in running_totals(df, ["k"], ["v"], num_partitions=parts).collect()}
    by_key = dict(zip(order.tolist(), values))
    want = np.cumsum([by_key[k] for k in sorted(by_key)])
    assert [got[k] for k in sorted(by_key)] == want.tolist()
