"""Results do not depend on how the rows are partitioned."""

import pytest

from tessera.plans import pages, posts, ratings


@pytest.mark.parametrize("job", [ratings.k_fold_ratings, ratings.per_user_holdout,
                                 pages.category_index, posts.topic_index, posts.sample_documents])
def test_same_rows_with_other_shuffle_partitions(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in job(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_binary_metrics_do_not_depend_on_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        a = pages.binary_metrics(spark, small_dir).first()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = pages.binary_metrics(spark, small_dir).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(abs(x - y) < 1e-12 for x, y in zip(a, b))


def test_arrival_times_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from tessera.plans import examples, purchases, streams
    jobs = [purchases.approx_hourly_buyers, purchases.parse_purchases, examples.parse_examples,
            streams.stream_batch_summary]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = [sorted(tuple(r) for r in job(spark, small_dir).collect()) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = [sorted(tuple(r) for r in job(spark, small_dir).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
