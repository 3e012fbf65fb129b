"""How many labelled documents a text model is fitted on."""

from pyspark.sql import functions as F

from mailsift.llm import text_model


def test_six_thousand_labelled_documents_are_used(spark, monkeypatch):
    sizes, fit = [], text_model.fit_ordinal
    monkeypatch.setattr(text_model, "fit_ordinal", lambda rows, targets, *a, **b: sizes.append(len(targets)) or fit(rows, targets, *a, **b))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id") % 2).alias("text"), (F.col("id") % 2).alias("grade"))
    text_model.fit_text_model(docs, docs, 2, text_model.Features(1), 0.01)
    assert sum(sizes) == 6000
