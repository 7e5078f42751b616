"""The corpus pipeline's stages on small made-up rows with odd cases."""

import collections

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, text_hash string"  # the last clashes with a name inside
# Made up for the tests.
PASSAGE = "the quiet harbour keeps its lanterns lit until every late boat has come home again"
QUESTION = "which of these seven rivers flows north past the old mill and the new bridge"


def made_up(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x") for i, t in rows], COLUMNS)


def texts_of(df):
    return collections.Counter((r["doc_id"], r["text"], r["n_chars"], r["text_hash"]) for r in df.collect())


def expected(rows):
    return collections.Counter((i, t, len(t or ""), "x") for i, t in rows)


def test_cutting_keeps_each_row_of_a_repeated_id(spark):
    rows = [(1, PASSAGE), (2, "Éa " + PASSAGE + " é"), (2, "other"), (2, "other"), (2, None), (2, ""), (None, PASSAGE), (3, "")]
    cut = pipeline.cut_repeated_passages(spark, made_up(spark, rows), "")
    assert cut.columns == made_up(spark, []).columns
    assert texts_of(cut) == expected([(i, "Éa  é" if t and t.startswith("É") else t) for i, t in rows])
    assert pipeline.cut_repeated_passages(spark, made_up(spark, []), "").count() == 0


def test_contamination_is_judged_row_by_row(spark, tmp_path):
    greek = "ΟΔΟΣ.ΑΒ " * 5  # the lower case of its sigma depends on what follows
    spark.createDataFrame([(1, QUESTION), (2, None), (3, greek)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(1, PASSAGE), (None, PASSAGE), (None, None), (4, ""), (5, QUESTION[:30])]
    dirty = [(1, "So: " + QUESTION.upper()), (None, QUESTION), (6, QUESTION + " x"), (7, greek.replace(".", " "))]
    assert texts_of(pipeline.drop_contaminated(spark, made_up(spark, clean + dirty), str(tmp_path))) == expected(clean)


def test_one_of_each_group_of_near_copies_stays(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(5, long), (3, long + " end"), (9, PASSAGE), (9, PASSAGE), (None, long), (4, None), (6, "")]
    kept = pipeline.drop_near_duplicates(spark, made_up(spark, rows), "")
    assert texts_of(kept) == expected([(3, long + " end"), (9, PASSAGE), (None, long), (4, None), (6, "")])


def test_toxic_documents_go_only_if_labels_say_so(spark, tmp_path):
    # Made-up words: "zark" marks toxic texts.
    rows = [(i, f"{'zark ' if i % 4 == 0 else ''}plain w{i % 7} text w{i % 11}") for i in range(2000)] + [(3000, None), (None, ""), (3001, "w1 " * 50000)]
    marks = [(i, int(i % 4 == 0)) for i in range(2000)]
    for name, kept in (("some", [r for r in rows if "zark" not in (r[1] or "")]), ("none", rows)):
        labels = spark.createDataFrame(marks if name == "some" else [], "doc_id long, toxic int")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert texts_of(pipeline.drop_toxic(spark, made_up(spark, rows), f"{tmp_path}/{name}")) == expected(kept)


def test_whole_run_encodes_what_is_left(spark, tmp_path):
    rows = [(1, PASSAGE), (2, PASSAGE), (3, " ".join(f"own{i}" for i in range(20)) + " " + PASSAGE), (4, "So: " + QUESTION), (5, None)]
    made_up(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 3, 5} and all(r.restored for r in got.values())
    inside = lambda ids: ", ".join(map(str, ids))
    assert inside(got[1].ids[3:8]) not in inside(got[3].ids) and len(got[3].ids) > 20 and len(got[5].ids) == 0
