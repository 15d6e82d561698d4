import corpus_pipeline
from crease.llm.decontaminate import find_benchmark_passages


def test_stages_take_effect_and_keep_the_columns(spark, medium, tmp_path):
    docs = first = spark.read.parquet(f"{medium}/documents.parquet")
    counts = [docs.count()]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, medium).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        counts.append(docs.count())
        if k < 4:
            assert docs.dtypes == first.dtypes, name
        if name == "benchmark passages":
            left = find_benchmark_passages(docs, spark.read.parquet(f"{medium}/benchmark.parquet"))
            assert left.where("n_hit * 20 >= n_words and n_hit > 0").count() == 0
    assert counts[0] >= counts[1] > counts[2] > counts[3] > counts[4] == counts[5] > 0
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_further_columns_stay_as_they_are(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").selectExpr("*", "doc_id * 2 as score", "'given' as lang_pred", "1 as kept", "2 as n_words")
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, medium)
        assert found.columns == docs.columns, name
        assert found.where("score <> doc_id * 2 OR lang_pred <> 'given' OR kept <> 1 OR n_words <> 2").count() == 0 < found.count()


def test_runs_on_empty_and_odd_tables(spark, data_dir, tmp_path):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
