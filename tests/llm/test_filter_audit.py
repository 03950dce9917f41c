from collections import Counter
from itertools import permutations
from pathlib import Path

import brute
import pyarrow.parquet as pq
from touchcredit.llm import term_matrix as tm
from touchcredit.llm.queries import document_filter_audit
from touchcredit.session import shared_dir

WORDS = " ".join(f"w{i}" for i in range(250))
# Made-up texts that fail single filters, several or none.
TEXTS = [(1, None, "en"), (2, "", "en"), (3, WORDS, "en"), (4, WORDS, "de"), (5, WORDS, None), (6, "a " * 300, ""), (7, WORDS + " #", "en"),
         (8, "ABC " + WORDS[:60], "de"), (9, " \x1c  x\n", "de"), (10, "a " * 300, "de"), (11, WORDS + " |" + "A" * 99, "en")]
LABELS = [(3, 1, 0), (4, 1, 0), (7, 0, 1), (8, None, 1), (99, 1, 1)]


def write(spark, folder, texts):
    docs = [(i, t, lang, "own", "own") for i, t, lang in texts]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, terms string, n_words string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def failed(text, earlier):
    text, words = text or "", brute.WORD.findall(text or "")
    capitals = sum("A" <= c <= "Z" for c in text)
    return "".join(name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")), "E": text in earlier}.items() if fails)


def test_every_order_step_by_step(spark, tmp_path):
    labels = {i: (q == 1, t == 1) for i, q, t in LABELS}
    docs = [(lang or "", failed(t, [x or "" for _, x, _ in TEXTS[:k]]), *labels.get(i, (False, False))) for k, (i, t, lang) in enumerate(TEXTS)]
    expected = {(lang, "".join(o), s): Counter() for lang in {d[0] for d in docs} for o in permutations("ABCDE") for s in range(1, 6)}
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        for lang, fails, good, toxic in docs:
            remover = next((f for f in order if f in fails), None)
            shapley[lang, remover] += 1
            for step, name in enumerate(order, 1):
                earlier = remover is not None and remover in order[:step - 1]
                expected[lang, order, step] += Counter(
                    kept=not earlier and name not in fails, removed=name == remover, redundant=earlier and name in fails,
                    unique_fails=fails == name, good_lost=good and name == remover, toxic_lost=toxic and name == remover)
    got = {(r["part"], r["filter_order"], r["step"]): r for r in document_filter_audit(spark, write(spark, tmp_path, TEXTS)).collect()}
    assert got.keys() == expected.keys()
    for key, r in got.items():
        counts = {c: expected[key][c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}
        assert r.asDict() == dict(part=key[0], filter_order=key[1], step=key[2], **counts, shapley=shapley[key[0], key[1][key[2] - 1]])


def test_no_documents(spark, tmp_path):
    assert document_filter_audit(spark, write(spark, tmp_path, [])).collect() == []


def test_matrix_gives_the_words_back(spark, monkeypatch):
    monkeypatch.setattr(tm, "PART_WORDS", 40)  # a dictionary of several parts
    matrix = tm.term_matrix(spark.createDataFrame([(i, t) for i, t, _ in TEXTS], "doc_id long, text string").repartition(4))
    words = {r["term"]: r["word"] for r in matrix.dictionary.collect()}
    assert sorted(words) == list(range(len(words))) and len(set(words.values())) == len(words)
    found = {}
    for b in matrix.blocks.collect():
        for k, document in enumerate(b["documents"]):
            cells = slice(b["starts"][k], b["starts"][k + 1])
            found[document["doc_id"]] = {words[t]: n for t, n in zip(b["terms"][cells], b["counts"][cells])}
    assert found == {i: Counter(brute.WORD.findall(t or "")) for i, t, _ in TEXTS}


def test_blocks_are_written_and_read_one_by_one(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"  # a block ends with its batch
    before = spark.conf.get(name)
    spark.conf.set(name, 5)
    try:
        tm.term_matrix(spark.createDataFrame([(i, f"w{i} w") for i in range(20)], "doc_id long, text string").coalesce(1))
    finally:
        spark.conf.set(name, before)
    newest = max(Path(shared_dir(spark)).glob("touchcredit/terms-*"), key=lambda p: p.stat().st_mtime)
    files = [pq.ParquetFile(f).metadata for f in newest.glob("*-local/*.parquet")]
    assert sum(f.num_rows for f in files) == 4
    assert {f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)} == {1}
