"""A keyed store equals a dict that is merged into, and writes only what changes."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from sentiloom.sources.keyed_store import DIFFERENT, KeyedStore

SCHEMA = "k STRING, n BIGINT, note STRING"


def store(spark, root):
    return KeyedStore(spark, root, "k", SCHEMA, buckets=8)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("replace_when", [None, DIFFERENT, "new.n < old.n"])
def test_merges_equal_a_dict(spark, scratch, replace_when):
    rng, table = random.Random(4), {}
    for _ in range(3):
        batch = [(f"k{rng.randrange(40)}", rng.randrange(5), rng.choice(["a", "é", None, ""])) for _ in range(30)]
        batch = list({row[0]: row for row in batch}.values())
        changed = {tuple(r) for r in store(spark, scratch).merge(frame(spark, batch), replace_when).collect()}
        expected = set()
        for row in batch:
            old = table.get(row[0])
            if old is None or replace_when == DIFFERENT and old != row or replace_when == "new.n < old.n" and row[1] < old[1]:
                table[row[0]] = row
                expected.add(row)
        assert changed == expected
        assert sorted(map(str, map(tuple, store(spark, scratch).rows().collect()))) == sorted(map(str, table.values()))


def test_only_changed_buckets_are_written(spark, scratch):
    table = store(spark, scratch)
    table.merge(frame(spark, [(f"k{i}", i, "x") for i in range(100)]))
    before = table.buckets()
    assert set(before) == set(range(8))
    assert table.merge(frame(spark, [(f"k{i}", i, "x") for i in range(100)]), DIFFERENT).count() == 0
    assert table.buckets() == before
    table.merge(frame(spark, [("k7", 7, "new")]), DIFFERENT)
    assert sum(before[b] != part for b, part in table.buckets().items()) == 1
    assert table.rows().count() == 100


def test_failed_merge_changes_nothing(spark, scratch, monkeypatch):
    table = store(spark, scratch)
    table.merge(frame(spark, [("a", 1, None)]))
    write = DataFrameWriter.parquet

    def fail_at_commit(self, path, *args, **kwargs):
        if "/commits/" in path:
            Path(path).mkdir(parents=True)
            raise OSError("lost")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as broken:
        broken.setattr(type(spark.range(1).write), "parquet", fail_at_commit)
        with pytest.raises(OSError, match="lost"):
            table.merge(frame(spark, [("b", 2, None)]))
    assert [r["k"] for r in table.rows().collect()] == ["a"]
    table.merge(frame(spark, [("b", 2, None)]))
    assert sorted(r["k"] for r in table.rows().collect()) == ["a", "b"]


def test_repeated_and_missing_keys(spark, scratch):
    table = store(spark, scratch)
    table.merge(frame(spark, [("a", 3, "z"), ("a", 2, "y"), ("a", 2, "x")]))
    assert [tuple(r) for r in table.rows().collect()] == [("a", 2, "x")]
    with pytest.raises(ValueError, match="no k"):
        table.merge(frame(spark, [(None, 1, "x")]))
    assert table.merge(frame(spark, [])).count() == 0
