"""The corpus pipeline over odd rows, stage by stage."""

import corpus_pipeline
from mailsift.llm import packing


def test_every_stage_keeps_the_columns_and_the_last_packs_all(spark, odd):
    docs = table = spark.read.parquet(f"{odd}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, odd).checkpoint()
        assert table.columns == docs.columns
        counts.append(table.count())
    good, distinct, clean, _ = counts
    assert docs.count() > good > distinct == clean > 0
    packed = corpus_pipeline.run(spark, odd)
    assert packed.where("start = 0").count() == counts[-1]
    made = packing.sequences(packed)
    assert made.where("length(ids) = 4 * length").count() == made.count() == packed.select("sequence_id").distinct().count()
