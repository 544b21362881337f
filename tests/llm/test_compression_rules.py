import random
import re
from collections import Counter

from sentiloom.llm.compression_rules import judge_texts, passing_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_random = random.Random(4)
_PROSE = " ".join("".join(_random.choice("etaoinshrdlu") for _ in range(_random.randint(2, 9))) for _ in range(900))
# Texts made up for these tests: prose-like, repetitive, random, tiny and odd ones.
TEXTS = [_PROSE, _PROSE[:1500], "spam ham eggs " * 400, "", None, " \n\t\v\f\r ", "één ñ # $x |", "a b a b a b c",
         "line one\nline one\n\n \n \nline one ", _PROSE + "\n" + _PROSE, "z" * 300_000,
         "".join(_random.choice("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/ ") for _ in range(9000))]


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    out = {r["doc_id"]: r for r in judge_texts(docs).collect()}
    assert len(out) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        row, expected = out[i], plain(text)
        assert tuple(row[1:6]) == expected
        assert row["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row["base_failed"] and row["kept"])


def test_prose_passes_and_repetitive_or_random_text_does_not(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 kept")
    passed = passing_documents(docs)
    assert passed.columns == docs.columns
    assert sorted(r["doc_id"] for r in passed.collect()) == [0, 1]
    assert passing_documents(docs.limit(0)).count() == 0


def test_limits_follow_the_texts_and_reject_what_repetition_counts_miss(spark):
    # Made-up texts: usual ones of syllables, repetitive ones of few words in changing order, random ones of any letters.
    rng = random.Random(12)
    syllables = ["".join(rng.choice("etaoinshrdlu") for _ in range(3)) for _ in range(80)]
    few = ["".join(rng.choices(syllables, k=2)) for _ in range(16)]
    usual = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    chance = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
    makers = [usual] * 400 + [lambda: rng.choice(few)] * 10 + [chance] * 10
    rows = [(i, " ".join(make() for _ in range(rng.randint(300, 500)))) for i, make in enumerate(makers)]
    rows += [(1000 + i, rows[0][1]) for i in range(900)]  # copies do not narrow the limits
    out = {r["doc_id"]: r for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(r["base_failed"] for r in out.values())
    assert not any(out[i]["kept"] for i in range(400, 420))
    assert sum(out[i]["kept"] for i in range(400)) >= 380
