"""Queries against their DuckDB SQL over the same Parquet tables."""

import os

import pytest

from tessera.plans import examples, numeric_rows, pages, posts, purchases, ratings, rentals, streams, vectors
from tests.oracle import duck_rows, read_sql

QUERIES = {
    "parse_purchases": purchases.parse_purchases,
    "purchase_summary": purchases.purchase_summary,
    "product_popularity": purchases.product_popularity,
    "bought_together": purchases.bought_together,
    "parse_examples": examples.parse_examples,
    "parse_page_rows": pages.parse_page_rows,
    "feature_stats": pages.feature_stats,
    "standardize_features": pages.standardize_features,
    "category_index": pages.category_index,
    "parse_ratings": ratings.parse_ratings,
    "user_ratings": ratings.user_ratings,
    "attach_titles": ratings.attach_titles,
    "top_rated_films": ratings.top_rated_films,
    "distinct_ratings": ratings.distinct_ratings,
    "ratings_split": ratings.ratings_split,
    "per_user_holdout": ratings.per_user_holdout,
    "k_fold_ratings": ratings.k_fold_ratings,
    "rental_features": rentals.rental_features,
    "prepare_failure_rows": numeric_rows.prepare_failure_rows,
    "failure_signals": numeric_rows.failure_signals,
    "label_first_rows": numeric_rows.label_first_rows,
    "word_count": posts.word_count,
    "line_audit": posts.line_audit,
    "top_words": posts.top_words,
    "frequent_words": posts.frequent_words,
    "topic_counts": posts.topic_counts,
    "token_counts": posts.token_counts,
    "rare_tokens": posts.rare_tokens,
    "vocabulary_funnel": posts.vocabulary_funnel,
    "top_tokens_by_stage": posts.top_tokens_by_stage,
    "rarest_tokens": posts.rarest_tokens,
    "filter_topic": posts.filter_topic,
    "tokenize_corpus": posts.tokenize_corpus,
    "hashing_tf": posts.hashing_tf,
    "idf_weights": posts.idf_weights,
    "tf_idf": posts.tf_idf,
    "document_similarity": posts.document_similarity,
    "similar_posts": posts.similar_posts,
    "topic_index": posts.topic_index,
    "naive_bayes_topic_model": posts.naive_bayes_topic_model,
    "topic_classification": posts.topic_classification,
    "parse_keyed_vectors": vectors.parse_keyed_vectors,
    "matrix_shape": vectors.matrix_shape,
    "center_vectors": vectors.center_vectors,
    "sample_documents": posts.sample_documents,
    "sample_tokens": posts.sample_tokens,
    "stream_batch_summary": streams.stream_batch_summary,
    "stream_user_totals": streams.stream_user_totals,
    "stream_purchase_preview": streams.stream_purchase_preview,
    "stream_purchase_store": streams.stream_purchase_store,
}


def test_every_sql_file_is_checked():
    sql_dir = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                           "tessera", "plans")
    names = {f[:-4] for f in os.listdir(sql_dir) if f.endswith(".sql")}
    assert names <= set(QUERIES)


def test_approx_hourly_buyers_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {r["hour"]: r for r in purchases.approx_hourly_buyers(spark, tables).collect()}
    exact = duck_rows(tables, "WITH valid AS (" + read_sql("parse_purchases").split("WITH valid AS (", 1)[1]
                      .rsplit("SELECT seq, received_at", 1)[0]
                      + "SELECT date_trunc('hour', received_at) AS hour, count(*) AS n, count(DISTINCT \"user\") AS u "
                      "FROM valid GROUP BY 1")
    assert len(approx) == len(exact)
    for hour, n, users in exact:
        row = approx[hour]
        assert row["purchases"] == n
        assert abs(row["approx_users"] - users) <= 0.05 * users
