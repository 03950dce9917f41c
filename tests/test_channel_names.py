"""Folding of channel names against Python's Unicode case folding, for every letter."""

from collections import defaultdict

from touchcredit.functions.names import fold_channel_name


def test_same_letters_fall_together(spark):
    letters = [c for c in map(chr, range(0x20000)) if c.isalpha()]
    folded, expected = defaultdict(set), defaultdict(set)
    for name, own in spark.createDataFrame([(c,) for c in letters], "name string").select("name", fold_channel_name("name")).collect():
        folded[own].add(name)
        expected[name.casefold()].add(name)
    assert sorted(map(sorted, folded.values())) == sorted(map(sorted, expected.values()))


def test_words(spark):
    names = ["\ufb01nd", "FIND", " Find\u00a0", "Stra\u00dfe  1", "STRASSE\t1"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(fold_channel_name("name")).collect()
    assert [r[0] for r in rows] == ["find", "find", "find", "strasse 1", "strasse 1"]
