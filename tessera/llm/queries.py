"""Jobs over the stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_network, chat, language, mixing, near_duplicates, nearest_vectors, packing, perplexity
from tessera.llm import licenses, secrets, toxicity, vector_codes
from tessera.llm.texts import learn_rows, stored
from tessera.sources.tables import read_table


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes (150 % of all words, at most twice each)."""
    docs = read_table(spark, tables_dir, "documents").withColumn("words", mixing.word_count("text"))
    return mixing.mix_sources(docs, "words").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of all trained text."""
    formatted = chat.format_conversations(messages.withColumn("parts", chat.text_parts(F.col("text"))))
    turns = chat.read_turns(F.col("formatted"))
    trained = chat.trained_text(F.col("formatted"), F.col("loss_spans"))
    read = formatted.withColumns({"turns": turns, "trained": trained})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word signals and the verdict of the quality rules for every document."""
    return perplexity.apply_quality_rules(read_table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document by position, with a digest of those that patterns alone find."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))

    def of(kind: str):
        return F.filter("findings", lambda f: f["kind"] == kind)

    def joined(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter("findings", lambda f: f["kind"] != "opaque")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("findings").alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of exact and near copies that each document belongs to."""
    return near_duplicates.find_near_duplicates(read_table(spark, tables_dir, "documents"))


def license_documents(docs: DataFrame) -> DataFrame:
    """Which documents are a whole licence text, and which licence."""
    return licenses.match_licenses(docs, licenses.known_licenses(docs.sparkSession))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all tokenised documents in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents")).drop("ids")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    learned = learn_rows("doc_id", 5, 0)
    net = byte_network.fit_quality_network(docs, labels.where(learned))
    return byte_network.score_quality(docs, net).select(
        "doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    learned = learn_rows("doc_id", 4, 2)
    model = language.fit_language_model(docs.where(learned))
    return language.identify_languages(docs, model).select(
        "doc_id", (~learned).alias("held_out"), "lang_pred", "score", "languages")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in four bytes, with its error and the error of all embeddings of its label."""
    coded, books = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    learned = learn_rows("doc_id", 4, 2)
    index = toxicity.fit_toxicity(docs, labels.where(learned))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "words")
