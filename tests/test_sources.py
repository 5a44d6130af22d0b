"""Readers and writers: text round trips through fresh folders."""

import os

from pyspark.sql import functions as F

from tessera.sources import files as S
from tessera.sources.sinks import stamped, vector_text, write_text


def test_text_round_trip_with_compression(spark, tmp_path, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "vector_lines.parquet")).select(
        F.col("line").alias("value"))
    write_text(lines, str(tmp_path / "plain"))
    write_text(lines, str(tmp_path / "nested" / "bz"), compression="bzip2")
    back = S.read_lines(spark, str(tmp_path / "plain"))
    assert sorted(r["value"] for r in back.collect()) == sorted(r["value"] for r in lines.collect())
    folder = S.read_directory(spark, str(tmp_path / "nested"))
    assert folder.count() == lines.count()
    assert all(r["path"].endswith(".bz2") for r in folder.select("path").distinct().collect())
    both = S.union_sources(spark, [str(tmp_path / "plain"), str(tmp_path / "nested" / "bz")])
    assert both.count() == 2 * lines.count()


def test_single_file_and_stamped_folder(spark, tmp_path):
    df = spark.createDataFrame([(1, [1.0, 2.5]), (2, [3.0])], "id long, v array<double>")
    target = stamped(str(tmp_path / "out-"))
    write_text(df, target, F.concat_ws(",", F.col("id").cast("string"), vector_text(F.col("v"), "|")),
               single_file=True)
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1 and os.path.basename(target)[4:].isdigit()
    assert sorted(r["value"] for r in S.read_lines(spark, target).collect()) == ["1,1.0|2.5", "2,3.0"]


def test_delimited_readers(spark, tmp_path):
    (tmp_path / "p.csv").write_text("ann,Cover,1.50\nbob,Case,2.00\n")
    got = S.read_purchases(spark, str(tmp_path / "p.csv")).collect()
    assert [(r["user"], str(r["price"])) for r in got] == [("ann", "1.50"), ("bob", "2.00")]
    (tmp_path / "r.tsv").write_text("1\t10\t4\t100\n2\t11\t5\t200\n")
    assert S.read_ratings(spark, str(tmp_path / "r.tsv")).count() == 2
    (tmp_path / "t.txt").write_text("10|Film One (1990)|01-Jan-1990||url|0|1\n")
    assert S.read_titles(spark, str(tmp_path / "t.txt")).first()["title"] == "Film One (1990)"
    raw = S.read_delimited(spark, str(tmp_path / "p.csv"), columns=3)
    assert raw.columns == ["_c0", "_c1", "_c2"]
    view = S.sql_view(raw, "raw_rows", "SELECT _c0 FROM raw_rows WHERE _c1 = 'Case'")
    assert [r["_c0"] for r in view.collect()] == ["bob"]


def test_corpus_reader_takes_topic_from_folder(spark, tmp_path):
    for topic, name, text in [("rec.autos", "1", "From: a\n\nbody one"), ("sci space", "2", "two")]:
        folder = tmp_path / "train" / topic
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    (tmp_path / "train" / "rec.autos" / "3").write_text("")
    got = {r["topic"]: r["text"] for r in S.read_corpus(spark, str(tmp_path / "train" / "*" / "*")).collect()}
    assert got == {"rec.autos": "From: a\n\nbody one", "sci space": "two"}


def test_token_store_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([("a", ["x", "y", "x"]), ("b", [])], "path string, tokens array<string>")
    S.save_tokens(docs, str(tmp_path / "tokens"))
    back = {r["path"]: r["tokens"] for r in S.load_tokens(spark, str(tmp_path / "tokens")).collect()}
    assert back == {"a": ["x", "y", "x"], "b": []}


def test_command_line_runs_a_job(spark, tmp_path, small_dir):
    from tessera import cli
    assert "purchase_summary" in cli.jobs() and "reduce_and_cluster" not in cli.jobs()
    out = str(tmp_path / "summary")
    cli.main(["run", "purchase_summary", small_dir, out])
    assert spark.read.parquet(out).count() == 1


def test_image_files_read_and_decode(spark, tmp_path):
    import numpy as np

    from tessera.operators.images import image_vectors
    from tests.test_models import png
    folder = tmp_path / "faces" / "Someone"
    folder.mkdir(parents=True)
    grey = np.full((40, 36, 1), 77, dtype=np.uint8)
    (folder / "Someone_1.png").write_bytes(png(36, 40, 0, grey))
    # A made-up file that is not an image at all.
    (folder / "Someone_2.png").write_bytes(b"not a png")
    files = S.read_image_files(spark, str(tmp_path / "faces" / "*" / "*.png"))
    got = {os.path.basename(r["path"]): r for r in image_vectors(files).collect()}
    assert set(got["Someone_1.png"]["features"]) == {77.0} and got["Someone_2.png"]["features"] is None


def test_cluster_job_on_a_text_folder(spark, tmp_path):
    import glob

    from pyspark.ml.clustering import KMeansModel

    from tessera.plans.vectors import reduce_and_cluster
    # Invented keyed vectors around three centres, one bad line and one short line.
    lines = [f"img/{i}.jpg," + "|".join(str(float((i % 3) * 50 + j % 4)) for j in range(6)) + "|"
             for i in range(30)] + ["bad,1|x|3", "short,1|2"]
    spark.createDataFrame([(x,) for x in lines[:16]], "value string").write.text(str(tmp_path / "in" / "a"))
    (spark.createDataFrame([(x,) for x in lines[16:]], "value string")
     .write.option("compression", "bzip2").text(str(tmp_path / "in" / "b")))
    out = reduce_and_cluster(spark, str(tmp_path / "in"), str(tmp_path / "model"), k_svd=4, k_clusters=3,
                             output_root=str(tmp_path / "out")).collect()
    assert len(out) == 30 and {r["cluster"] for r in out} <= {0, 1, 2}
    assert len(KMeansModel.load(str(tmp_path / "model")).clusterCenters()) == 3
    assert len(glob.glob(str(tmp_path / "out" / "ids" / "part-*"))) == 1
    stamped_dirs = glob.glob(str(tmp_path / "out" / "projection-*"))
    assert len(stamped_dirs) == 1 and len(os.path.basename(stamped_dirs[0])) == len("projection-") + 14
