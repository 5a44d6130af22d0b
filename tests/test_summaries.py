"""Bounded summaries: frequent words of a stream, and buyers of any period from hourly sketches."""

import os
from collections import Counter

import numpy as np
import pytest

from tessera.plans import purchases, streams
from tessera.streaming import words as SW


def check(found, true, share, error):
    """The promised bounds, for rows of word, n, error against true counts."""
    total = sum(true.values())
    listed = {r["word"]: r for r in found}
    assert len(listed) == len(found) and {w for w, n in true.items() if n >= share * total} <= set(listed)
    for word, r in listed.items():
        assert r["n"] - r["error"] <= true[word] <= r["n"] and r["error"] <= error * total
        assert true[word] >= (share - error) * total


def test_frequent_words_of_a_skewed_stream(spark, tmp_path):
    rng, share, error = np.random.default_rng(7), 0.02, 0.01
    true, handle = Counter(), SW.word_handler(SW.word_store(str(tmp_path / "w"), error, fan=3))
    for epoch in range(8):  # invented words; new rare ones come with every batch
        if epoch == 5:  # after a stop, the last batch is sent again
            handle = SW.word_handler(SW.word_store(str(tmp_path / "w"), error, fan=3))
            handle(batch, epoch - 1)
        texts = [" ".join([f"w{min(int(w), 5000) + epoch * (w > 60)}" for w in rng.zipf(1.3, 200)]) for _ in range(10)]
        for text in texts:
            true.update(text.split())
        batch = spark.createDataFrame([(f"{epoch}/{i}", t) for i, t in enumerate(texts)], "path string, text string")
        handle(batch, epoch)
    store = SW.word_store(str(tmp_path / "w"), error, fan=3)
    found = SW.frequent_words(spark, store, share).collect()
    check(found, true, share, error)
    assert found[0]["error"] > 0 and store.merged(spark, "words").count() <= 101


def test_no_words_give_no_rows(spark, tmp_path):
    store = SW.word_store(str(tmp_path / "w"), 0.1)
    assert SW.frequent_words(spark, store, 0.2).count() == 0
    SW.word_handler(store)(spark.createDataFrame([("a", " \n")], "path string, text string"), 0)
    assert SW.frequent_words(spark, store, 0.2).count() == 0


def test_stored_posts(spark, small_dir):
    true = Counter()
    for r in spark.read.parquet(os.path.join(small_dir, "posts.parquet")).collect():
        true.update(r["text"].split())
    check(streams.stream_frequent_words(spark, small_dir).collect(), true, 0.001, 0.0001)


def test_buyers_of_every_period(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    users, bought = {}, Counter()
    for r in purchases.purchases(spark, tables).collect():
        hour = r["received_at"].replace(minute=0, second=0, microsecond=0)
        users.setdefault(hour, set()).add(r["user"])
        bought[hour] += 1
    hours = sorted(users)
    found = {(r["first_hour"], r["last_hour"]): r for r in purchases.buyers_by_period(spark, tables).collect()}
    assert len(found) == len(hours) * (len(hours) + 1) // 2
    for i in range(len(hours)):
        for j in range(i, len(hours)):
            row, within = found[hours[i], hours[j]], hours[i:j + 1]
            assert row["purchases"] == sum(bought[h] for h in within)
            assert row["approx_users"] == pytest.approx(len(set().union(*(users[h] for h in within))), rel=0.05)
