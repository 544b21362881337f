import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from sentiloom.llm import compression_rules, jaccard_join, repeated_bytes
from sentiloom.llm.jaccard_join import jaccard_components, keep_one_per_component
from sentiloom.llm.repeated_bytes import without_repeated_bytes
from sentiloom.llm.sentence_spans import without_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, letters="etaoinsh"):
    return [("".join(rng.choice(letters) for _ in range(rng.randint(2, 7)))) + (". " if rng.random() < 0.15 else "")
            for _ in range(n)]


def corpus():
    """Made-up texts: exact and near copies, shared passages, repeated and null ids, empty and odd texts."""
    rng = random.Random(8)
    rows = [(None, "lonely words without an id"), (3, None), (4, ""), (5, " \n\t "), (6, "Two Words"), (7, "two  words"),
            (8, "a b c d e"), (9, "é ñ ü ß ö"), (10, "x" * 70_000), (10, "other text under the same id")]
    passage = prose(rng, 60)
    for family in range(6):
        base = prose(rng, rng.randint(30, 300))
        for _ in range(7):
            words = list(base)
            for _ in range(rng.randint(0, len(base) // 30)):
                words[rng.randrange(len(words))] = "changed"
            if rng.random() < 0.3:
                words[5:5] = passage
            rows.append((100 + len(rows), " ".join(words)))
    rows += [(500 + i, " ".join(prose(rng, 8))) for i in range(10)] + [(700 + i, "one copy of many " * 9) for i in range(20)]
    rows += [(705, "one copy of many " * 9), (None, "one copy of many " * 9), (None, "an end without an id, twice over " * 2)] * 2
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x") for row in corpus()], "doc_id long, text string, block string").repartition(5)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_all_pairs(spark, docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_TASK", 300)  # splits families over tasks
    rows = corpus()
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [i for (i, _), own in zip(rows, group, strict=True) if own == g and i is not None]
    expected = sorted(((i, len(s), min(ids(g), default=None)) for (i, _), s, g in zip(rows, sets, group, strict=True)), key=str)
    assert sorted((tuple(r) for r in jaccard_components(docs).collect()), key=str) == expected
    kept = keep_one_per_component(docs)
    assert kept.columns == docs.columns
    last = lambda r: (r[0] is None, r[0] or 0)
    firsts = [min((r for r, own in zip(rows, group, strict=True) if own == g), key=last)[0] for g in set(group)]
    assert sorted(map(str, firsts)) == sorted(str(r["doc_id"]) for r in kept.collect())
    assert jaccard_components(docs.limit(0)).count() == 0


def test_near_copies_go_by_row_and_columns_stay(spark):
    """Made-up rows that share an id, repeat or have none, with columns named like those in use."""
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, 7), (2, text + " end", 7), (2, "a text of its own that must stay here", 7), (None, text, 7), (1, text, 7), (3, " ", 7), (3, " ", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    assert sorted((r["doc_id"], r["text"][:3], r["node"]) for r in keep_one_per_component(docs).collect()) == [
        (1, "w0 ", 7), (2, "a t", 7), (3, " ", 7), (3, " ", 7)]


def covered(rows):
    """Bytes left of each row, checking every 50-byte string against all earlier ids."""
    first = {}
    key = lambda i: float("inf") if i is None else i
    texts = [(key(i), (text or "").encode()) for i, text in rows]
    for i, text in texts:
        for at in range(len(text) - 49):
            first[text[at : at + 50]] = min(i, first.get(text[at : at + 50], i))
    out = {}
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\x01" * 50
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.setdefault(i, []).append((len(text), sum(gone), len(re.findall(b"\x01+", bytes(gone))), left))
    return out


@pytest.mark.parametrize("search_bytes", [1 << 20, 2000])
def test_removed_bytes_equal_a_search_of_all_strings(spark, docs, monkeypatch, search_bytes):
    monkeypatch.setattr(repeated_bytes, "SEARCH_BYTES", search_bytes)
    rows = corpus()
    found = {}
    for r in without_repeated_bytes(docs).collect():
        found.setdefault(float("inf") if r["doc_id"] is None else r["doc_id"], []).append(
            (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])))
    assert {i: sorted(texts) for i, texts in found.items()} == {i: sorted(texts) for i, texts in covered(rows).items()}
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def test_frequent_lines_and_long_runs_go(spark):
    """Made-up texts: one line among different neighbours in thousands of texts, and long text that repeats itself."""
    rng = random.Random(5)
    line = "This line stands in every text, whatever comes before or after."
    rows = [(i, f"{rng.getrandbits(160):x} {line} {rng.getrandbits(160):x}") for i in range(16_000)]
    rows += [(20_000 + i, f"{i}{'-' * (30_000 + i)}{i}") for i in range(3)] + [(30_000 + i, f"{i} " + "ab, " * (900 + i)) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))] for r in without_repeated_bytes(docs).collect()}
    assert found == covered(rows)


def test_frequent_anchors_are_told_to_all_their_blocks(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "FREQUENT", 5)
    rows = [(1, 0, 1), (2, 0, 1), (2, 1, 1), (3, 0, 6), *((4, b, 1) for b in range(9)), (5, 0, 3), (5, 1, 3), (6, 2, 1)]
    key, block, work = (list(column) for column in zip(*rows, strict=True))
    table = pa.table({"key": pa.array(key, pa.int64()), "block": pa.array(block, pa.int32()), "work": pa.array(work, pa.int32())})
    expected = [(k, b, k > 2) for k, b, _ in rows if k not in (1, 6)]
    for size in (1, 2, 3, 7, 100):
        out = pa.Table.from_batches(repeated_bytes._shared(iter(table.to_batches(max_chunksize=size))))
        told = list(zip(*(out.column(c).to_pylist() for c in ("key", "block", "frequent")), strict=True))
        assert told == expected


def test_one_string_in_very_many_blocks(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SEARCH_BYTES", 100)
    n = 50
    columns = [[-7] * n, list(range(n)), list(range(n)), [0] * n, [3] * n, [60] * n, [9] * n, [None] * n]
    table = pa.table([pa.array(c, f.type) for c, f in zip(columns, repeated_bytes._SEGMENT, strict=True)], schema=repeated_bytes._SEGMENT)
    out = pa.Table.from_batches(repeated_bytes._search(iter(table.to_batches(max_chunksize=4))))
    assert out.column("block").to_pylist() == list(range(1, n))


def test_only_later_spans_of_sentences_go(spark):
    passage = "The first sentence has some words. The second one has more of them! Is there a third one too?"
    rows = [(1, f"Alpha beta gamma delta. {passage} Omega psi chi."), (2, f"Another start here. {passage}\nAnd another end."),
            (3, "Short. Short. Short. Short."), (4, None), (5, "Nothing is repeated in this text. At all."), (None, passage),
            (6, passage.replace(" ", "  "))]
    out = {r["doc_id"]: r for r in without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(out) == len(rows)
    assert out[1]["text"] == rows[0][1] and out[1]["n_removed"] == 0
    assert out[2]["text"] == "Another start here. And another end."
    assert (out[3]["text"], out[4]["text"], out[5]["text"]) == (rows[2][1], "", rows[4][1])
    assert out[None]["text"] == out[6]["text"] == "" and out[6]["n_removed"] == 3


def test_passages_without_three_whole_sentences_go(spark):
    # Made-up texts: two sentences, a passage that starts and ends within sentences, and lines without punctuation or spaces.
    rng = random.Random(21)
    run = lambda n: " ".join("".join(rng.choices("etaoinsh", k=6)) for _ in range(n))
    two, middle, plain = f"{run(9)}. {run(9)}.", run(120), run(60)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(90))
    thai = "".join(chr(rng.randrange(0x0E01, 0x0E2E)) for _ in range(90))
    alone = [two, plain, chinese, thai, run(12), run(15).replace(" ", "! ")]
    rows = [(i, text) for i, text in enumerate(alone * 2)]
    rows += [(20, f"{run(7)} {middle} {run(5)}."), (21, f"{run(4)} {middle} {run(8)}."), (22, f"{run(12)}\u3002{chinese}"), (23, run(40))]
    out = {r["doc_id"]: r["text"] for r in without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i] for i in range(12)] == alone + [""] * 6
    assert out[20] == rows[12][1] and out[23] == rows[15][1]
    left = set(out[21].split()) & set(middle.split())
    assert len(left) < 40 and set(rows[13][1].split()[:4]) <= set(out[21].split())
    assert len(out[22]) < len(rows[14][1]) - 50


@pytest.mark.parametrize("task", [jaccard_join._sketches(5), lambda rows: compression_rules._judge(rows, {})])
def test_large_batches_are_hashed_in_small_parts(task):
    rng = random.Random(4)
    texts = ["".join(prose(rng, 250)).encode() for _ in range(3000)]
    batch = pa.record_batch({"doc_id": range(3000), "node": range(3000), "text": pa.array(texts, pa.binary())})
    list(task(iter([batch[:10]])))  # sets up what every batch shares
    tracemalloc.start()
    try:
        assert sum(len(part) for part in task(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 16e6
    finally:
        tracemalloc.stop()
