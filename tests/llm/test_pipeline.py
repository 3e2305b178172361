from corpus_pipeline import drop_near_copies, drop_toxic


def test_scattered_changes_make_no_copy(spark):
    words = [f"w{k}" for k in range(200)]
    # One word in twenty differs: 82% of the word pairs are shared, but only 60% of the runs of five.
    changed = [f"x{k}" if k % 20 == 10 else w for k, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join([*words, "end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [1, 2]


def test_one_row_of_each_group_stays(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (None, "g h"), (None, "g h"), (5, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in drop_near_copies(spark, docs, "").collect()), key=str)
    assert got == sorted([(4, "a b c d e f"), (None, "g h"), (5, None), (None, "")], key=str)


def test_corpora_without_usable_labels_stay_whole(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"plain text number {k}") for k in range(40)] + [(40, None), (41, "")], "doc_id long, text string")
    for name, labels in (("none", []), ("clean", [(k, 0) for k in range(40)]), ("toxic", [(k, 1) for k in range(40)]), ("unknown", [(1, None)])):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == 42
