import corpus_pipeline
from corpus import without_repeated_passages


def test_stages_hand_on_the_columns_of_documents(spark, tmp_path, docs):
    docs = docs.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as long) as n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    given = spark.read.parquet(f"{tmp_path}/documents.parquet")
    n = given.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, given, str(tmp_path)).persist()
        assert result.dtypes == given.dtypes, name
        assert 0 < result.count() <= n
        assert result.where("n_chars <> length(text)").count() == 0
        given, n = result, result.count()
    texts = {row.doc_id: row.text for row in given.collect()}
    assert not any(removed for _, removed, _ in without_repeated_passages(texts, 50).values())

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(texts)


def test_stages_of_an_empty_table(spark, tmp_path, no_docs):
    docs = no_docs.selectExpr("doc_id", "text", "lang", "source", "cast(0 as long) as n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_copies_emptied_of_their_lines_are_dropped(spark):
    rows = [(i, "One line of words\nand another one", 0) for i in range(12)] + [(20, "", 0), (21, "One line of words\nand its own end", 0)]
    kept = corpus_pipeline.drop_boilerplate_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 20, 21]
