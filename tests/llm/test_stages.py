"""The pipeline's stages on small made-up documents with extra columns."""

from spinlog.llm import stages

WORDS = "some river runs past old mills where people bake bread".split()


def test_stages_hand_documents_on(spark, tmp_path):
    texts = [" ".join(WORDS[n % 7 :] + [f"word{n}"] * 3 + WORDS) for n in range(60)]
    rows = [(n, t + (" nitwit" if n % 5 == 0 else ""), "en", "s", len(t), "extra") for n, t in enumerate(texts)]
    rows += [rows[1], (100, None, None, None, None, None), (101, "", "en", None, 0, "x"), (102, rows[2][1], "en", "s", 1, "copy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
    labels = [(n, 1, int(n % 5 == 0)) for n in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    clean = stages.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted([n for n in range(60) if n % 5] + [1, 100, 101, 102])
    single = stages.keep_one_of_each_group(spark, clean, str(tmp_path))
    kept = [r.doc_id for r in single.collect()]
    assert len(kept) == len(set(kept)) and {100, 101} <= set(kept) and 102 not in kept
    mixed = stages.mix_sources(spark, single, str(tmp_path))
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= set(kept)
    packed = stages.pack_sequences(spark, mixed, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed.collect()}
