import zlib

from pyspark.sql import functions as F

from touchcredit.llm.queries import document_shards
from touchcredit.llm.sharding import read_shards, write_shards

# Made-up texts: nothing, copies, a repeated row and a long text.
TEXTS = [(0, None), (1, ""), (2, "é"), (3, "long " * 40_000), (4, "row"), (4, "row"), *[(i, "copy") for i in range(5, 60)], (None, "x")]
SCHEMA = "doc_id long, text string, shard string, slot string, record string"


def write(spark, folder, texts):
    spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_every_document_has_one_place(spark, tmp_path):
    got = document_shards(spark, write(spark, tmp_path, TEXTS)).collect()
    data = [(i, (t or "").encode()) for i, t in TEXTS]
    assert sorted(map(str, ((r["doc_id"], r["size"], r["text_crc32"]) for r in got))) == sorted(str((i, len(t) + 1, zlib.crc32(t))) for i, t in data)
    slots = {k: sorted(r["slot"] for r in got if r["shard"] == k) for k in range(16)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {len(TEXTS) // 16, len(TEXTS) // 16 + 1}


def test_order_follows_the_seed_alone(spark, tmp_path):
    docs = spark.read.parquet(write(spark, tmp_path, TEXTS) + "/documents.parquet")

    def order(name, **options):
        write_shards(docs, f"{tmp_path}/{name}", F.lit(1), shards=4, **options)
        return [r["record"]["doc_id"] for r in read_shards(docs, f"{tmp_path}/{name}").orderBy("shard", "slot").collect()]

    first = order("a")
    assert first == order("b") and first != order("c", seed=1) and first != [i for i, _ in TEXTS]
    assert sorted(map(str, order("d", bucket_bytes=1))) == sorted(str(i) for i, _ in TEXTS)


def test_no_documents(spark, tmp_path):
    assert document_shards(spark, write(spark, tmp_path, [])).collect() == []
