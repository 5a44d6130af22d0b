"""Text jobs over the forum ``posts`` table: words, tokens, TF-IDF and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import embeddings as E
from tessera.operators import metrics as M
from tessera.operators import text as X
from tessera.operators import tfidf as TF
from tessera.operators.numbering import dense_index
from tessera.operators.similarity import most_similar
from tessera.session import run_folder
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

TRAIN = "board-train"
TEST = "board-test"


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.with_path_parts(read_table(spark, tables_dir, "posts").select("path", "text"))


def train_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).where(F.col("split") == TRAIN)


# ---- words and lines -------------------------------------------------------

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.word_count(posts(spark, tables_dir))


def line_audit(spark: SparkSession, tables_dir: str, keys=("one", "two")) -> DataFrame:
    return X.line_audit(posts(spark, tables_dir), tuple(keys))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return X.top_k(word_count(spark, tables_dir), "word", k).select("rank", "word", "n")


def frequent_words(spark: SparkSession, tables_dir: str, min_exclusive: int = 20) -> DataFrame:
    return word_count(spark, tables_dir).where(F.col("n") > min_exclusive)


def topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (posts(spark, tables_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("topic")))


def filter_topic(spark: SparkSession, tables_dir: str, needle: str = "misc") -> DataFrame:
    return (posts(spark, tables_dir).where(F.col("path").contains(needle))
            .select("path", "topic", "text"))


def sample_documents(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                     seed: int = 42) -> DataFrame:
    return X.poisson_sample(posts(spark, tables_dir).select("path", "text"), "path", fraction, seed)


# ---- tokens ----------------------------------------------------------------

def sample_tokens(spark: SparkSession, tables_dir: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """A repeatable sample with replacement from the tokens of three cleaning stages, to judge them by eye.

    Every occurrence of a piece between spaces can be drawn (``space``), so frequent ones show up often;
    of the word tokens (``word``) and those without digits (``no_digits``) every distinct one can.
    """
    p = posts(spark, tables_dir)
    pieces = p.select("path", F.posexplode(X.space_tokens(F.col("text"))).alias("place", "token"))
    words = p.select(F.explode(X.word_tokens(F.col("text"))).alias("token")).distinct()
    pools = [("space", pieces, F.concat_ws(":", "path", "place")), ("word", words, F.col("token")),
             ("no_digits", words.where(~F.col("token").rlike("[0-9]")), F.col("token"))]
    members = None
    for stage, tokens, key in pools:
        pool = tokens.select(F.lit(stage).alias("stage"), "token", F.concat(F.lit(f"{stage}:"), key).alias("member"))
        members = pool if members is None else members.unionByName(pool)
    return X.poisson_sample(members, "member", fraction, seed).select("stage", "token")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.token_counts(posts(spark, tables_dir))


def rare_tokens(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    return X.rare_tokens(train_posts(spark, tables_dir), min_count)


def _stage_counts(spark: SparkSession, tables_dir: str) -> dict:
    counts = token_counts(spark, tables_dir)
    stops = F.array(*[F.lit(w) for w in X.STOP_WORDS])
    no_stop = counts.where(~F.array_contains(stops, F.col("token")))
    return {"no_digits": counts, "no_stop_words": no_stop,
            "min_length": no_stop.where(F.length("token") >= 2)}


def top_tokens_by_stage(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    stages = _stage_counts(spark, tables_dir)
    out = None
    for name, counts in stages.items():
        part = X.top_k(counts, "token", k).select(F.lit(name).alias("stage"), "rank", "token", "n")
        out = part if out is None else out.unionByName(part)
    return out


def rarest_tokens(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    base = _stage_counts(spark, tables_dir)["min_length"]
    out = None
    for name, counts in (("min_length", base), ("no_rare", base.where(F.col("n") >= 2))):
        part = X.top_k(counts, "token", k, ascending=True).select(
            F.lit(name).alias("stage"), "rank", "token", "n")
        out = part if out is None else out.unionByName(part)
    return out


def tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token sequences of all posts, computed lazily."""
    return X.tokenize(posts(spark, tables_dir), rare_tokens(spark, tables_dir))


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise every post; store the rare-token list and the token table; return the tokens."""
    folder = run_folder(spark, "tokens")
    rare = write_table(rare_tokens(spark, tables_dir), f"{folder}/rare_tokens")
    return write_table(X.tokenize(posts(spark, tables_dir), rare), f"{folder}/posts")


def _tokenized_vocabulary(spark: SparkSession, tables_dir: str, p: DataFrame) -> DataFrame:
    """Distinct tokens of the tokenised posts: the distinct cleaned tokens without the rare ones.

    Same set as exploding the token sequences, but the anti join runs on
    distinct tokens instead of every occurrence, and no regrouping by post.
    """
    cleaned = X.without_short(X.without_stop_words(X.without_digits(X.word_tokens(F.col("text")))))
    vocab = p.select(F.explode(cleaned).alias("token")).distinct()
    kept = vocab.join(rare_tokens(spark, tables_dir).select("token"), "token", "left_anti")
    return kept.agg(F.count(F.lit(1)).alias("n"))


def vocabulary_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = posts(spark, tables_dir)
    text = F.col("text")
    stages = [
        ("space", X.distinct_count(p, X.space_tokens(text, lower=True))),
        ("word", X.distinct_count(p, X.word_tokens(text))),
        ("no_digits", X.distinct_count(p, X.without_digits(X.word_tokens(text)))),
        ("tokenized", _tokenized_vocabulary(spark, tables_dir, p)),
    ]
    out = None
    for name, df in stages:
        part = df.select(F.lit(name).alias("stage"), F.col("n").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


# ---- hashed features, TF-IDF and topics -------------------------------------

def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TF.hashing_tf(tokenized(spark, tables_dir))


def _train_count(spark: SparkSession, tables_dir: str) -> int:
    return train_posts(spark, tables_dir).count()


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    tok = tokenized(spark, tables_dir)
    train_tf = TF.hashing_tf(tok.where(F.col("split") == TRAIN))
    return TF.idf_weights(train_tf, _train_count(spark, tables_dir))


def _weights(tok: DataFrame, n_train: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """TF-IDF of all posts with IDF from the training posts.

    The term counts carry the split (and ``carry``), so the IDF is a
    conditional count on the same counts (one tokenisation, one reused
    exchange).
    """
    keep = tuple(dict.fromkeys(("split",) + tuple(carry)))
    tf = TF.hashing_tf(tok, carry=keep)
    idf = TF.idf_weights(tf, n_train, fitted_on=F.col("split") == TRAIN)
    return TF.tf_idf(tf, idf, n_train, carry=tuple(carry))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weights(tokenized(spark, tables_dir), _train_count(spark, tables_dir))


def _stored_tokens(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    rare = write_table(rare_tokens(spark, tables_dir), f"{folder}/rare_tokens")
    return write_table(X.tokenize(posts(spark, tables_dir), rare), f"{folder}/tokens")


def document_similarity(spark: SparkSession, tables_dir: str, per_topic: int = 2) -> DataFrame:
    """Cosine of TF-IDF vectors for pairs of probe posts (the first training posts per topic).

    Only the IDF needs all training posts; weights are computed for the probes alone.
    """
    folder = run_folder(spark, "similarity")
    tok = _stored_tokens(spark, tables_dir, folder)
    train = tok.where(F.col("split") == TRAIN)
    n_train = train.count()
    idf = TF.idf_weights(TF.hashing_tf(train), n_train)
    first = TF.first_per_group(train.where(F.size("tokens") > 0), "topic", "path", per_topic)
    probes = write_table(first, f"{folder}/probes")
    weights = write_table(TF.tf_idf(TF.hashing_tf(probes), idf, n_train), f"{folder}/weights")
    return TF.cosine_pairs(weights, probes.select("path", "topic"))


def similarity_by_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cosine of all pairs of posts within one topic and across topics.

    A real topic structure shows as a higher mean within topics.
    """
    folder = run_folder(spark, "similarity")
    tok = _stored_tokens(spark, tables_dir, folder)
    n_train = tok.where(F.col("split") == TRAIN).count()
    return TF.mean_cosine_by_relation(write_table(_weights(tok, n_train, carry=("topic",)), f"{folder}/weights"))


def similar_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every post the k other posts most like it in content, whatever their topic."""
    folder = run_folder(spark, "similarity")
    tok = _stored_tokens(spark, tables_dir, folder)
    weights = _weights(tok, tok.where(F.col("split") == TRAIN).count())
    return most_similar(weights, k).withColumnRenamed("other", "other_path")


def topic_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_index(train_posts(spark, tables_dir), "topic")


def naive_bayes_topic_model(spark: SparkSession, tables_dir: str,
                            smoothing: float = 0.1) -> DataFrame:
    tok = tokenized(spark, tables_dir)
    weights = _weights(tok, _train_count(spark, tables_dir), carry=("split", "topic"))
    train_docs = tok.where(F.col("split") == TRAIN).select("path", "topic")
    train_weights = weights.where(F.col("split") == TRAIN).drop("split")
    model = TF.naive_bayes_fit(train_weights, train_docs, topic_index(spark, tables_dir), smoothing)
    return model.select("topic", "prior_log", "bucket", "term_log")


def topic_classification(spark: SparkSession, tables_dir: str,
                         smoothing: float = 0.1, tokens_folder: str | None = None) -> DataFrame:
    """Naive Bayes on cleaned TF-IDF against naive Bayes on raw space-split counts.

    Token sequences are read from the stored token table: the one in
    ``tokens_folder`` when given (as written by :func:`tokenize_corpus`), else
    a fresh one written by this job.  The weight tables are stored too, so
    fitting and scoring read them instead of recomputing them.
    """
    folder = run_folder(spark, "topic-classification")
    if tokens_folder:
        tok = spark.read.parquet(tokens_folder)
    else:
        rare = write_table(rare_tokens(spark, tables_dir), f"{folder}/rare_tokens")
        tok = write_table(X.tokenize(posts(spark, tables_dir), rare), f"{folder}/tokens")
    index = write_table(dense_index(tok.where(F.col("split") == TRAIN), "topic"), f"{folder}/index")
    n_train = tok.where(F.col("split") == TRAIN).count()
    docs = tok.select("path", "topic", "split")
    train_docs = docs.where(F.col("split") == TRAIN)
    test_docs = docs.where(F.col("split") == TEST).join(index, "topic")

    raw = posts(spark, tables_dir).select(
        "path", "split", "topic", X.space_tokens(F.col("text"), lower=False).alias("tokens"))
    feature_sets = {
        "tfidf": _weights(tok, n_train, carry=("split", "topic")),
        "raw_counts": TF.hashing_tf(raw, carry=("split", "topic")).withColumnRenamed("tf", "weight"),
    }
    out = None
    for name, weights in feature_sets.items():
        weights = write_table(weights, f"{folder}/weights_{name}")
        # The weights carry split and topic: fitting is a filter, not a join.
        train_weights = weights.where(F.col("split") == TRAIN).drop("split")
        model = write_table(TF.naive_bayes_fit(train_weights, train_docs, index, smoothing),
                            f"{folder}/model_{name}")
        pred = TF.naive_bayes_predict(model, weights.select("path", "bucket", "weight"),
                                      test_docs.select("path"))
        scored = pred.join(test_docs.select("path", F.col("index").alias("label")), "path")
        m = M.multiclass_metrics(scored, "label", "prediction")
        part = m.select(F.lit(name).alias("features"), F.col("n").alias("test_docs"),
                        "accuracy", "weighted_f1")
        out = part if out is None else out.unionByName(part)
    return out


def save_topic_model(spark: SparkSession, tables_dir: str, folder: str, smoothing: float = 0.1) -> None:
    """Store all that sorting new posts needs: rare tokens, IDF, number of training posts, topic model."""
    rare = write_table(rare_tokens(spark, tables_dir), f"{folder}/rare_tokens")
    tok = write_table(X.tokenize(train_posts(spark, tables_dir), rare), f"{folder}/tokens")
    n_train = write_table(tok.agg(F.count("*").alias("n")), f"{folder}/n_train").first()["n"]
    index = write_table(dense_index(tok, "topic"), f"{folder}/topic_index")
    tf = TF.hashing_tf(tok, carry=("topic",))
    idf = write_table(TF.idf_weights(tf, n_train), f"{folder}/idf_weights")
    weights = TF.tf_idf(tf, idf, n_train, carry=("topic",))
    write_table(TF.naive_bayes_fit(weights, tok.select("path", "topic"), index, smoothing), f"{folder}/topic_model")


def classify_posts(new_posts: DataFrame, folder: str) -> DataFrame:
    """``path, prediction, score`` of ``path, text`` rows, from the tables in ``folder`` alone."""
    spark = new_posts.sparkSession
    rare, idf, n_train, model = (spark.read.parquet(f"{folder}/{name}")
                                 for name in ("rare_tokens", "idf_weights", "n_train", "topic_model"))
    tok = write_table(X.tokenize(new_posts, rare), run_folder(spark, "new-tokens"))
    weights = TF.tf_idf(TF.hashing_tf(tok), idf, n_train.first()["n"])
    best = TF.naive_bayes_predict(model, weights, tok).withColumnRenamed("prediction", "index")
    topics = model.where(F.col("bucket").isNull()).select("index", F.col("topic").alias("prediction"))
    return best.join(topics, "index", "left").select("path", "prediction", "score")


def classify_new_posts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Sort the test posts into topics with the model in ``folder`` (by default one is stored first)."""
    if folder is None:
        folder = run_folder(spark, "topic-model")
        save_topic_model(spark, tables_dir, folder)
    return classify_posts(posts(spark, tables_dir).where(F.col("split") == TEST).select("path", "text"), folder)


def topic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the sorted test posts per topic; the row without a topic has the weighted means."""
    folder = run_folder(spark, "topic-model")
    save_topic_model(spark, tables_dir, folder)
    topics = spark.read.parquet(f"{folder}/topic_index").select("topic")
    test = posts(spark, tables_dir).where(F.col("split") == TEST).select("path", "topic")
    return M.class_report(classify_new_posts(spark, tables_dir, folder).join(test, "path"), topics, "topic")


# ---- word vectors ------------------------------------------------------------

def word_vector_model(spark: SparkSession, tables_dir: str, iterations: int = 1):
    return E.fit_word_vectors(tokenized(spark, tables_dir), iterations=iterations)


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-dimensional skip-gram vectors of the tokenised posts (window 5, minimum count 5)."""
    return E.vector_table(word_vector_model(spark, tables_dir))


def probe_words(spark: SparkSession, tables_dir: str, n: int = 3, tok: DataFrame | None = None) -> list[str]:
    """Default probes: the most frequent cleaned tokens of the training posts."""
    tok = tok if tok is not None else tokenized(spark, tables_dir)
    counts = (tok.where(F.col("split") == TRAIN).select(F.explode("tokens").alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return [r["token"] for r in X.top_k(counts, "token", n).collect()]


def word_synonyms(spark: SparkSession, tables_dir: str, words=None, k: int = 20) -> DataFrame:
    """The k nearest words by cosine of each probe word (default: the most frequent tokens).

    The token table is computed once and persisted for the probe count and
    the fit.
    """
    tok = tokenized(spark, tables_dir).persist()
    try:
        probes = list(words) if words else probe_words(spark, tables_dir, tok=tok)
        # The vector table is read from the fitted model; nothing is retrained later.
        vectors = E.vector_table(E.fit_word_vectors(tok))
    finally:
        tok.unpersist()
    return E.nearest_words(vectors, probes, k)


def export_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``word:v1 v2 ...`` lines of every learned vector; return the lines."""
    folder = run_folder(spark, "word-vectors")
    lines = E.vector_lines(word_vectors(spark, tables_dir))
    lines.write.mode("errorifexists").text(folder)
    return spark.read.text(folder)
