import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_narrow_the_corpus_and_pack_the_rest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).checkpoint()
        assert left.columns == given.columns, name
        assert 0 < left.count() <= docs.count()
        docs = left
    assert docs.count() == docs.select("doc_id").distinct().count() < given.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n < 4096").count() <= 1
