"""Search and its treap against scores computed plainly."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentiloom.llm import impact_treap, ranked_search

DOCS = "doc_id long, text string, score long"


def plain_search(docs, items, k):
    def terms(text):
        return re.findall(ranked_search.TERM, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, held in counts:
            m = 75 + (25 * sum(held.values()) * n_docs // total if total else 0)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m))
                        for t in terms(text) if t in held)
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        found |= {(item_id, rank, None if d == math.inf else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("leaf", [1, 4, 2048])
def test_treap_finds_the_best_columns(monkeypatch, leaf):
    monkeypatch.setattr(impact_treap, "LEAF_COLUMNS", leaf)
    rng = np.random.default_rng(leaf)
    for _ in range(60):
        n_rows, n_columns = rng.integers(1, 40, 2)
        picked = rng.choice(n_rows * n_columns, rng.integers(0, n_rows * n_columns + 1), replace=False)
        values = rng.integers(0, rng.choice([2, 50, 10**6]), len(picked))
        grid = np.zeros((n_rows, n_columns), np.int64)
        grid[picked // n_columns, picked % n_columns] = values
        treap = impact_treap.build_treap(picked // n_columns, picked % n_columns, values)
        assert len(treap.value) == len(picked)
        rows, ids, k = rng.choice(n_rows, rng.integers(1, n_rows + 1), replace=False), rng.permutation(n_columns), int(rng.integers(1, 9))
        weights = rng.integers(0, 9, len(rows))
        sums = (grid[rows] * weights[:, None]).sum(0)
        best = sorted((-s, i) for s, i in zip(sums.tolist(), ids.tolist(), strict=True) if s)[:k]
        found, scores = impact_treap.best_columns(treap, rows, weights, ids, k)
        assert [(-s, i) for s, i in zip(scores.tolist(), found.tolist(), strict=True)] == best


# Made-up texts: ties, repeated ids, none, punctuation only, other alphabets, and one longer than a piece.
TEXTS = [(5, "The cat sat."), (3, "the CAT sat"), (9, None), (8, "!?"), (None, "cat naïve Ünder"), (None, "cat naïve Ünder"), (3, "dog dog dog"),
         (11, "cat " * 3000 + "dog-" * 2000), (12, "x" * 5000), (13, "数据 cat 数据"), (14, "ünder the dog")]
ITEMS = [(1, "cat cat dog the"), (2, "Ünder NAÏVE 数据"), (3, "unheard"), (4, None), (None, "sat"), (6, "dog"), (6, "the")]


@pytest.mark.parametrize(("k", "per_pass"), [(20, 200_000), (2, 200_000), (3, 2)])
def test_search_equals_plain_scores(spark, monkeypatch, k, per_pass):
    for name, size in (("BLOCK_BYTES", 40), ("PIECE_BYTES", 1000), ("TERMS_PER_PASS", per_pass)):
        monkeypatch.setattr(ranked_search, name, size)
    index = ranked_search.build_index(spark.createDataFrame([(*t, 0) for t in TEXTS], DOCS).repartition(2))
    found = ranked_search.best_documents(index, spark.createDataFrame(ITEMS, "item_id long, text string"), k)
    merged = [i for i in ITEMS if i[0] != 6] + [(6, "dog the")]
    assert {tuple(r) for r in found.collect()} == plain_search(TEXTS, merged, k)


def test_search_over_given_documents(spark, small_dir):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect()]
    found = {tuple(r) for r in ranked_search.benchmark_matches(spark, small_dir).collect()}
    assert found == plain_search(read("documents", "doc_id"), read("benchmark", "item_id"), 20)


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, "...")]], ids=["no rows", "null", "no terms"])
def test_nothing_to_find(spark, texts):
    index = ranked_search.build_index(spark.createDataFrame([(*t, 0) for t in texts], DOCS))
    assert ranked_search.best_documents(index, spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0


def test_an_index_is_stored_a_few_blocks_at_a_time(spark):
    # Tasks that hold many blocks together, of several megabytes each, run out of memory.
    texts = spark.range(6, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a"), ranked_search.BLOCK_BYTES).alias("text"))
    index = ranked_search.build_index(texts)
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in index.inputFiles()]
    assert [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)] == [ranked_search.BLOCKS_AT_ONCE, 2]
