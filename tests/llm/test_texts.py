import json
import os
import random
from collections import defaultdict
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiloom.llm import subword_classifier
from sentiloom.llm.binary_packing import pack_documents, piece_lengths
from sentiloom.llm.license_scan import find_licenses, known_licenses
from sentiloom.llm.source_mix import cheapest_flow, mixed_documents, n_words, source_targets, with_copies


def test_pieces_give_the_tokens_back(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", None, "Hello  world\n\n it's\t5 <|endoftext|> ", "a<|endoftext|><|endoftext|>b",
             "é ñ 漢字 🙂 " * 40, "word " * 3000, " ", "z" * 3000, "a" + " " * 1_000_000 + "b\n"]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = defaultdict(list)
    rows = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for r in rows:
        assert r["length"] == len(r["ids"]) // 4 and r["length"] in {2**k for k in range(11)}
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[i if i else None])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert piece_lengths(2048 + 5) == [1024, 1024, 4, 1]
    assert pack_documents(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_targets_share_the_total_up_to_three_times_a_source():
    assert source_targets({"a": 100, "b": 100, "c": 100, None: 100}) == pytest.approx(
        {"a": 2000 / 13, "b": 800 / 13, "c": 400 / 13, None: 2000 / 13})
    capped = source_targets({"a": 10, "b": 500, "c": 500})
    assert capped["a"] == 30 and capped["b"] == pytest.approx(2 * capped["c"]) and sum(capped.values()) == pytest.approx(1010)


def test_flow_repeats_as_little_as_it_can():
    # The shared pool can serve either source, so neither has to repeat its own.
    pools = {("a",): 100, ("b",): 100, ("a", "b"): 100}
    assert cheapest_flow(pools, {"a": 200.0, "b": 100.0}) == {("a",): 100, ("b",): 100, ("a", "b"): 100}
    assert sum(cheapest_flow(pools, {"a": 350.0, "b": 0.0}).values()) == 350


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    rows = [(i if i % 50 else 0, "w " * rng.randint(0, 30), rng.choice(["a", "a", "a", "b", None]), 5) for i in range(3000)]
    rows.append((9999, None, "empty", 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").repartition(6)
    taken = with_copies(docs, F.array("source"), n_words("text")).withColumn("n", n_words("text"))
    out = {r["source"]: r for r in taken.groupBy("source").agg(
        F.sum("n").alias("held"), F.sum(F.expr("n * copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    targets = source_targets({s: r["held"] for s, r in out.items()})
    assert all(abs(r["taken"] - targets[s]) <= 30 and r["most"] <= 3 for s, r in out.items())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(n_words("text")).alias("n")).collect()}
    assert all(abs(words.get(s, 0) - target) <= 30 for s, target in targets.items())
    assert sorted(mixed.collect(), key=str) == sorted(mixed_documents(docs).collect(), key=str)
    assert mixed_documents(docs.limit(0)).count() == 0
    own = mixed_documents(docs.withColumn("copies", F.lit(7)))
    assert {r["copies"] for r in own.select("copies").distinct().collect()} == {7}


def test_whole_texts_and_lines_match_known_licenses(spark):
    known = known_licenses(spark)
    text = json.loads(files("sentiloom.llm").joinpath("known_licenses.json").read_text("utf-8"))["MIT"][0]
    rows = [(1, "Copyright (c) 2021 Someone\n\n" + text.upper().replace("SUBLICENSE", "sub-licence")), (2, text + " More words."),
            (3, "Some prose.\nReleased under the MIT Licence!\nlicensed under CC BY-NC 4.0"), (4, None), (5, ""), (None, "“Some” words"),
            (6, "Copyright 2020 Someone")]
    out = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert len(out) == len(rows)
    assert [out[i]["license_id"] for i in (1, 2, 3, 4, 5, None, 6)] == ["MIT", *[None] * 6]
    assert out[3]["notices"] == ["CC-BY-NC-4.0", "MIT"] and out[5]["notices"] == []


def test_full_licenses_match_with_and_without_title(spark):
    folder = files("sentiloom.llm")
    text = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.joinpath("license_texts").iterdir()}
    short = json.loads(folder.joinpath("known_licenses.json").read_text("utf-8"))
    mit, apache = short["MIT"][0].removeprefix("MIT License"), text["Apache-2.0"]
    cases = [*text.items(), ("MIT", mit), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n" + mit),
             ("BSD-3-Clause", "BSD 3-Clause License\n\n" + short["BSD-3-Clause"][0].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
             ("Apache-2.0", apache[apache.index("TERMS AND") :]), ("Apache-2.0", apache[: apache.index("APPENDIX")]),
             ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2019 Someone")),
             ("GPL-3.0-only", text["GPL-3.0-only"].split("2007", 1)[1].replace("https:", "http:")), (None, apache[:5000])]
    # A made-up source file with the usual header, wrapped and behind comment marks.
    header = ("# Copyright 2019 Someone\n#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
              "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n"
              "# (at your option) any later version.\n#\n# More.\n")
    rows = [(i, case) for i, (_, case) in enumerate(cases)] + [(100, header), (101, apache[apache.rindex("Licensed under") :])]
    out = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).collect()}
    assert [out[i]["license_id"] for i in range(len(cases))] == [license_id for license_id, _ in cases]
    assert out[100]["notices"] == ["GPL-3.0-or-later"] and out[101]["notices"] == ["Apache-2.0"]


def test_classifier_learns_on_held_out_texts(spark):
    # Made-up prose (label 1), and the same prose with signs or repeated words (label 0).
    rng = random.Random(6)
    def text(label):
        words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(60)]
        return " ".join(words if label else rng.choice([[w + "$%" for w in words], [words[0]] * 60]))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(450)]
    model = subword_classifier.fit(spark.createDataFrame(rows[:300], "doc_id long, text string, label int"))
    scored = subword_classifier.score_texts(spark.createDataFrame([*rows[300:], (900, None, 1), (None, "", 0)],
                                                                  "doc_id long, text string, score int"), model).collect()
    labels = dict((i, label) for i, _, label in rows[300:])
    assert len(scored) == 152 and all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([(r["score"] >= 0.7) == labels[r["doc_id"]] for r in scored if r["doc_id"] in labels]) > 0.95
