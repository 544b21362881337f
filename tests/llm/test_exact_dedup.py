import hashlib
import re

from sentiloom.llm.exact_dedup import exact_groups, normalised_digest, without_copies

SCHEMA = "doc_id long, text string, keep_id string"
ROWS = [(5, "a  b\n", "x"), (3, "a b ", None), (9, "a\tb ", "x"), (4, "ab", None), (7, None, None), (8, "", "y"),
        (None, "alone", None), (None, "a b ", None), (2, "twice", "z"), (2, "twice", "z"), (2, "other", "z"),
        (11, "A b ", None), (12, "a b ", None), (13, "w " * 50_000, None), (14, "w\n" * 50_000, None)]


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_groups_equal_a_plain_grouping(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    out = exact_groups(docs.withColumn("text_sha256", normalised_digest("text"))).collect()
    assert len(out) == len(ROWS)
    for row in out:
        group = [i for i, text, _ in ROWS if digest(text) == digest(row["text"])]
        ids = [i for i in group if i is not None]
        assert (row["text_sha256"], row["group_size"]) == (digest(row["text"]), len(group))
        assert row["keep_id"] == (min(ids) if ids else None)
    kept = [r for r in out if r["kept"]]
    assert len(kept) == len({r["text_sha256"] for r in out}) == len({r["text_sha256"] for r in kept})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_documents_keep_their_columns_and_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert without_copies(docs).columns == docs.columns
    assert without_copies(docs).count() == len({digest(text) for _, text, _ in ROWS})
    assert without_copies(docs.limit(0)).count() == 0
    assert {tuple(r) for r in without_copies(docs).collect()} <= set(ROWS)  # keep_id is the caller's own column


def test_a_large_group_and_many_single_rows(spark):
    rows = [(i, "copy") for i in range(500)] + [(1000 + i, f"text {i}") for i in range(500)]
    out = without_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert sorted(r["doc_id"] for r in out) == [0, *range(1000, 1500)]
