from pyspark.sql import functions as F

from touchcredit.llm.toxicity import training_sample


def test_copies_are_drawn_one_by_one(spark):
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    labels = texts.select("doc_id", F.lit(1).alias("toxic"))
    drawn = training_sample(texts, labels, "text", "toxic", "doc_id", 0.25, 0.5).agg(F.count_if("confirmed"), F.count_if("unlabelled")).first()
    assert 850 < drawn[0] < 1150 and 1850 < drawn[1] < 2150
