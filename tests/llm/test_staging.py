"""What operators on whole texts set up for their session."""

import pyarrow as pa
from pyspark.sql import functions as F

from touchcredit.llm.staging import Staging
from touchcredit.session import TEXT_BATCH


def test_long_texts_reach_workers_a_few_megabytes_at_a_time(spark):
    Staging(spark, "batches")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [sum(len(x.as_py()) for x in batch.column(0))]})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [r["bytes"] for r in texts.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) == 30_000_000 and max(found) <= TEXT_BATCH + 10_000
