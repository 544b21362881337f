from collections import Counter, defaultdict

import numpy as np
import pytest

from sentiloom.llm.uniform_shards import communication_matrix, hypergeometric, uniform_shards


def test_matrix_deals_every_row_and_fills_shards_evenly():
    sent = [7, 0, 500, 33, 1]
    matrix = communication_matrix(sent, 6, seed=3)
    assert matrix.sum(axis=1).tolist() == sent
    assert sorted(set(matrix.sum(axis=0))) in ([90], [90, 91])


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(5)
    drawn = Counter(hypergeometric(rng, 4, 6, 5) for _ in range(20_000))
    expected = {0: 6 / 252, 1: 60 / 252, 2: 120 / 252, 3: 60 / 252, 4: 6 / 252}
    assert set(drawn) == set(expected)
    assert all(abs(drawn[k] / 20_000 - p) < 0.015 for k, p in expected.items())
    assert abs(hypergeometric(rng, 10**12, 3 * 10**12, 4 * 10**6) - 10**6) < 10_000


@pytest.mark.parametrize("rows", [
    [],
    [(1, "a", None)],
    [(i % 7 if i % 5 else None, "same" if i % 3 else None, i) for i in range(400)],  # repeated and null keys
    [(1, "copy", 0)] * 301,
])
def test_shards_are_even_slots_gapless_and_rows_whole(spark, rows):
    # The input already has a column named shard; it is replaced.
    df = spark.createDataFrame(rows, "doc_id long, text string, shard long").withColumnRenamed("shard", "slot")
    out = uniform_shards(df, shards=5, seed=2, senders=4).collect()
    slots = defaultdict(list)
    for row in out:
        slots[row["shard"]].append(row["slot"])
    sizes = [len(slots[s]) for s in range(5)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter(r[:2] for r in rows)


def test_same_seed_same_shards_and_neighbours_part(spark):
    df = spark.range(2000).withColumnRenamed("id", "doc_id")
    first = {r["doc_id"]: (r["shard"], r["slot"]) for r in uniform_shards(df, 10, 4, 8).collect()}
    assert first == {r["doc_id"]: (r["shard"], r["slot"]) for r in uniform_shards(df, 10, 4, 8).collect()}
    together = sum(first[i][0] == first[i + 1][0] for i in range(1999))
    assert 120 < together < 280
