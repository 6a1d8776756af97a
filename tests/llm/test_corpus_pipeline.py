from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_contaminated, drop_toxic, keep_known_languages, keep_one_of_similar, run, tokenise
from tests.llm.conftest import sentence

ONE, TWO, THREE = (" ".join(f"{word}{i}" for i in range(40)) for word in ("sun", "moon", "star"))


def left(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_one_row_of_each_group_stays_whatever_its_id(spark, documents):
    rows = [(1, ONE, "en"), (1, ONE, "en"), (2, TWO, "en"), (2, ONE + " more", "en"), (None, TWO, "en"), (None, THREE, "en"), (None, THREE, "en"), (3, None, "en"), (3, "", "en")]
    assert left(keep_one_of_similar(spark, documents(rows), "")) == [(0, THREE), (1, ONE), (2, TWO), (3, ""), (3, "")]
    assert keep_one_of_similar(spark, documents([]), "").count() == 0


def test_each_row_is_judged_by_its_own_text(spark, documents, scratch_dir):
    spark.createDataFrame([(1, ONE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    leaking = f"{sentence('en', 1)} {ONE} {sentence('en', 2)}"
    rows = [(1, leaking, "en"), (1, TWO, "en"), (None, leaking, "en"), (None, THREE, "en"), (2, None, "en"), (4, TWO, "en"), (4, TWO, "en")]
    assert left(drop_contaminated(spark, documents(rows), scratch_dir)) == [(0, THREE), (1, TWO), (2, ""), (4, TWO), (4, TWO)]


def test_texts_in_no_known_language_go_and_columns_stay(spark, documents):
    rows = [(i, sentence("en" if i % 2 else "de", i, 80), "en" if i % 2 else "de") for i in range(120)]
    rows += [(500, "кто где как " * 40, None), (501, None, "en"), (502, "", None), (503, "12 34", None), (1, rows[1][1], "en")]
    docs = documents(rows).withColumn("score", F.lit(7)).withColumn("rejected", F.lit("input"))
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(120), 1]) and {(r.score, r.rejected) for r in found} == {(7, "input")}
    assert keep_known_languages(spark, documents([]), "").count() == 0


def test_toxic_texts_go_and_columns_stay(spark, documents, scratch_dir):
    # "gruk" stands for an insult in these made-up texts
    rows = [(i, sentence("en", i, 40) + (" gruk you gruk " if i % 3 == 0 else " ") + sentence("en", i + 1, 40), "en") for i in range(240)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = documents(rows + [(900, None, "en"), (901, "", "en")]).withColumn("score", F.lit(7)).withColumn("predicted", F.lit("input"))
    kept = drop_toxic(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert {r.doc_id for r in found} == {i for i in range(240) if i % 3} | {900, 901} and {(r.score, r.predicted) for r in found} == {(7, "input")}


def test_tokens_decode_to_the_text(spark, documents):
    rows = tokenise(spark, documents([(1, "One two.", "en"), (2, None, "en"), (3, "", None), (3, "Ünï 🙂", "de")]), "").collect()
    assert all(r.decodes for r in rows) and sorted(r.n_tokens > 0 for r in rows) == [False, False, True, True]


def test_run_applies_every_stage(spark, documents, scratch_dir):
    rows = [(i, sentence("en", i, 60) + f" number{i} " + " ".join(f"a{i}b{j}" for j in range(3)), "en") for i in range(60)]
    rows += [(100, rows[3][1], "en"), (101, ONE + " " + rows[5][1], "en"), (102, "кто где как " * 40, None)]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, ONE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, scratch_dir).checkpoint()
    found = run(spark, scratch_dir)
    assert sorted(map(str, found.collect())) == sorted(map(str, docs.collect()))
    ids = {r.doc_id for r in found.collect()}
    assert ids and not ids & {100, 101, 102}
