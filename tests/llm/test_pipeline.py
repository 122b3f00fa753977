import corpus_pipeline


def test_copies_are_dropped_row_by_row(spark, documents):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, "a copy", "a"), (1, "a clean text", "a"), (2, "A copy", "a"), (2, "a copy", "b"), (None, "a copy", "a"),
            (None, "no id", "a"), (None, "no id", "a"), (5, long, "a"), (6, long + " more", "a"), (6, "another text", "a"),
            (None, long + " end", "a")]
    exact = corpus_pipeline.drop_exact_copies(spark, documents(rows), "")
    got = sorted((str(r["doc_id"]), r["text"].lower()) for r in exact.collect())
    near = [("5", long), ("6", long + " more"), ("None", long + " end")]
    others = [("1", "a clean text"), ("2", "a copy"), ("6", "another text"), ("None", "no id")]
    assert got == sorted(near + others)
    left = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert sorted((str(r["doc_id"]), r["text"].lower()) for r in left.collect()) == sorted(near[:1] + others)
    assert left.columns == documents(rows).columns
