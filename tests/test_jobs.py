"""Jobs against independent reference SQL, round trips and brute-force versions."""

import html.parser
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from sentiloom.operators import features, graph
from sentiloom.plans import inputs, layout_jobs, model_jobs, reference_sql, review_jobs
from sentiloom.session import read_table
from sentiloom.sources import layouts

JOB_MODULES = (review_jobs, model_jobs)
REFERENCE_JOBS = sorted(reference_sql.all_sql())


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", REFERENCE_JOBS)
def test_job_equals_reference_sql(spark, odd_dir, name):
    got = [tuple(r) for r in job(name)(spark, odd_dir).collect()]
    ref = duckdb_rows(odd_dir, reference_sql.statement(name))
    assert not diff(got, ref), diff(got, ref)


def test_sort_by_stars_is_ordered(spark, small_dir):
    rows = review_jobs.sort_by_stars(spark, small_dir).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["StarCount"] is not None, r["StarCount"] or 0, r["review_id"]) for r in rows]
    assert keys == sorted(keys)


def test_kv_round_trip(spark, odd_dir):
    cleaned = review_jobs.clean_reviews(spark, odd_dir)
    records = layouts.kv_records(cleaned)
    keys = sorted(int(r["key"].split(":")[1]) for r in records.collect())
    assert keys == list(range(cleaned.count()))
    back, quarantine = layouts.kv_import(records.withColumnRenamed("key", "record_key")
                                         .withColumnRenamed("value", "record_value"), 10**10)
    assert quarantine.count() == 0
    expect = cleaned.orderBy("review_id").collect()
    got = back.orderBy("idx").collect()
    assert [tuple(r)[1:] for r in got] == [tuple(r)[1:] for r in expect]
    sample = records.first()["value"]
    assert sample == json.dumps(json.loads(sample))


def test_kv_import_skips_missing_keys(spark):
    # made up for the test: three records, one past num_rows, one malformed, one foreign key
    rows = [("row:0", '{"Name": "a", "StarCount": 5}'), ("row:2", '{"Name": "b", "Date": "2024-07-05 10:00:00"}'),
            ("row:3", '{"Name": "c"}'), ("row:1", "not json"), ("session:ab", "{}"), ("row:01", "{}")]
    df = spark.createDataFrame(rows, "record_key string, record_value string")
    back, quarantine = layouts.kv_import(df, 3)
    got = sorted((r["idx"], r["Name"], str(r["Date"])) for r in back.collect())
    assert got == [(0, "a", "None"), (2, "b", "2024-07-05")]
    assert [r["idx"] for r in quarantine.collect()] == [1]


def test_wide_column_round_trip(spark, small_dir):
    rows, _ = model_jobs.training_set(spark, small_dir)
    rows = rows.drop("split").cache()
    back = layouts.wide_import(layouts.wide_cells(rows)
                               .withColumn("cell_ts", F.current_timestamp())
                               .withColumn("cell_value", F.encode("value", "UTF-8")))
    keyed = rows.select(layouts.row_key("review_id").alias("row_key"), "Review", "Sentiment", "SkuInfo_index",
                        "tokens", "number_of_tokens")
    def as_key(r):
        return tuple(tuple(v) if isinstance(v, list) else v for v in r)

    # An empty review is written as an empty cell, which reads back as a stored null;
    # its single empty token likewise reads back as no tokens.  Every other row survives whole.
    full = keyed.filter(F.col("Review") != "")
    got = back.join(full.select("row_key"), "row_key", "left_semi")
    assert Counter(map(as_key, got.collect())) == Counter(map(as_key, full.collect()))
    empty = back.join(keyed.filter(F.col("Review") == "").select("row_key"), "row_key", "left_semi").collect()
    assert all(r["Review"] is None and r["tokens"] == [] for r in empty)
    rows.unpersist()


def test_wide_import_newest_version_wins(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    cells = [("k", "cf1", "Review", t0, b"old"), ("k", "cf1", "Review", t1, b"new"),
             ("k", "cf2", "Sentiment", t1, b""), ("k", "cf3", "SkuInfo_index", t1, b"NaN"),
             ("k", "cf4", "tokens", t1, b""), ("k", "cf5", "number_of_tokens", t1, b"3.0"),
             ("j", "cf9", "other", t1, b"x")]
    df = spark.createDataFrame(cells, "row_key string, family string, qualifier string, cell_ts timestamp, cell_value binary")
    got = {r["row_key"]: r for r in layouts.wide_import(df).collect()}
    assert got["k"]["Review"] == "new" and got["k"]["Sentiment"] is None
    assert got["k"]["SkuInfo_index"] is None and got["k"]["tokens"] == [] and got["k"]["number_of_tokens"] is None
    assert got["j"]["Review"] is None and got["j"]["tokens"] is None


def test_document_import_types(spark):
    # made up for the test: documents with a string star count, a missing field and a truncated body
    docs = [("1", '{"_id": {"$oid": "1"}, "Name": "a", "StarCount": "5", "Sentiment": 2, "helpful": 3}'),
            ("2", '{"Name": "b\\u00e9", "Review": "x", "StarCount": 4}'), ("3", '{"Name": "c", "StarCount": 4'),
            ("4", '{"Name": 123, "Review": null, "StarCount": 5.0, "Sentiment": 0}'), ("5", '[1, 2]')]
    rows, quarantine = layouts.document_import(spark.createDataFrame(docs, "doc_id string, body string"))
    got = {r["doc_id"]: r for r in rows.collect()}
    assert got["1"]["StarCount"] is None and got["1"]["Sentiment"] == 2
    assert got["2"]["Name"] == "bé" and got["2"]["Sentiment"] is None
    assert got["4"]["Name"] is None and got["4"]["StarCount"] is None and got["4"]["Sentiment"] == 0
    assert sorted(r["doc_id"] for r in quarantine.collect()) == ["3", "5"]


def test_graph_counts_and_flatten(spark):
    rows = [(1, "n", "same", "a", None, 5), (2, "m", "same", "a", None, 4), (3, "o", None, "b", None, 1)]
    df = spark.createDataFrame(rows, "review_id long, Name string, Review string, SkuInfo string, Date date, StarCount int")
    products, vertices, edges = graph.build_graph(df)
    counts = {r["label"]: r["count"] for r in graph.node_counts(products, vertices).collect()}
    assert counts == {"Product": 2, "Review": 2}
    assert graph.flatten(products, vertices, edges).count() == 2


def test_components_match_union_find(spark, small_dir):
    comps = {r["node"]: r["component"] for r in layout_jobs.reviewer_product_components(spark, small_dir).collect()}
    cleaned = review_jobs.normalize_skus(spark, small_dir).join(
        review_jobs.clean_reviews(spark, small_dir).select("review_id", "Name"), "review_id")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in cleaned.collect():
        if r["Name"] is None or not r["SkuInfo"]:
            continue
        a, b = find("r:" + r["Name"]), find("p:" + r["SkuInfo"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    expect = {n: min(members) for members in groups.values() for n in members}
    assert comps == expect


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 600)] + [(7, 7), (9, 8), (8, 9), (9, 8), (None, 3)]
    found = {r["node"]: r["component"] for r in graph.connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 600)} | {7: 7, 8: 8, 9: 8}
    assert graph.connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


class _Blocks(html.parser.HTMLParser):
    """Brute-force extraction with the standard library parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.lists = [], {"middle": [], "item-content": [], "top": []}

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = set((a.get("class") or "").split())
        node = {"tag": tag, "classes": classes, "src": a.get("src"), "children": [], "text": []}
        if self.stack:
            self.stack[-1]["children"].append(node)
        if tag == "div":
            for c in self.lists:
                if c in classes:
                    self.lists[c].append(node)
        if tag not in ("img", "br"):
            self.stack.append(node)

    def handle_endtag(self, tag):
        if tag not in ("img", "br") and self.stack:
            self.stack.pop()

    def handle_data(self, data):
        if self.stack:
            self.stack[-1]["children"].append(data)


def _text(node):
    parts = []
    for c in node["children"]:
        if isinstance(c, str):
            s = c.strip()
            if s:
                parts.append(s)
        else:
            parts.append(_text(c))
    return "".join(parts)


def _find(node, pred):
    for c in node["children"]:
        if isinstance(c, dict):
            if pred(c):
                return c
            hit = _find(c, pred)
            if hit:
                return hit
    return None


def _brute_force(page_id, page_html, marker):
    p = _Blocks()
    p.feed(page_html)
    out = []
    lists = p.lists
    for pos, (m, c, t) in enumerate(zip(lists["middle"], lists["item-content"], lists["top"])):
        name = _find(m, lambda n: n["tag"] == "span")
        content = _find(c, lambda n: n["tag"] == "div" and "content" in n["classes"])
        sku = _find(c, lambda n: n["tag"] == "div" and "skuInfo" in n["classes"])
        date = _find(t, lambda n: n["tag"] == "span" and {"title", "right"} <= n["classes"])
        box = _find(t, lambda n: n["tag"] == "div" and {"container-star", "starCtn", "left"} <= n["classes"])
        if None in (name, content, sku, date, box):
            continue
        stars = 0
        for ch in box["children"]:
            if isinstance(ch, dict) and ch["tag"] == "img" and "star" in ch["classes"] and ch["src"] == marker:
                stars += 1
        if stars >= 1:
            out.append((page_id, pos, _text(name), _text(content), _text(sku), _text(date), stars))
    return out


def test_split_is_stable_and_near_target(spark, small_dir):
    ids = spark.range(0, 20000).withColumnRenamed("id", "review_id")
    a = ids.select("review_id", features.split_of("review_id").alias("s"))
    b = ids.repartition(7).select("review_id", features.split_of("review_id").alias("s"))
    assert a.exceptAll(b).count() == 0
    share = a.filter(F.col("s") == "train").count() / 20000
    assert abs(share - 0.7) <= 0.01


def test_oversample_rules(spark):
    def counts(maj, mino, other):
        labels = [2] * maj + [0] * mino + [1] * other
        df = spark.createDataFrame([(i, s) for i, s in enumerate(labels)], "review_id long, Sentiment int")
        out = features.oversample(df, "Sentiment", 2, 0)
        c = Counter(r["Sentiment"] for r in out.collect())
        return c[2], c[0], c[1]

    assert counts(7, 2, 1) == (7, 6, 0)
    assert counts(3, 2, 1) == (3, 2, 1)
    assert counts(7, 0, 1) == (7, 0, 1)


def test_length_histogram_edges(spark):
    from sentiloom.operators.profiling import length_histogram

    df = spark.createDataFrame([(1,), (16,), (31,), (None,)], "number_of_tokens int")
    got = {r["bin"]: r["count"] for r in length_histogram(df).collect()}
    assert len(got) == 30 and got[0] == 1 and got[15] == 1 and got[29] == 1 and sum(got.values()) == 3
    const = {r["bin"]: r["count"] for r in length_histogram(spark.createDataFrame([(4,), (4,)], "number_of_tokens int")).collect()}
    assert const[15] == 2 and sum(const.values()) == 2


def test_metrics_example(spark):
    from sentiloom.operators import modelling

    df = spark.createDataFrame([(2, 2.0), (2, 2.0), (2, 2.0), (0, 2.0)], "label int, prediction double")
    row = modelling.weighted_metrics(modelling.confusion_counts(df, "label", "prediction").withColumn("m", F.lit("x")),
                                     ["m"]).first()
    assert (row["Accuracy"], row["Precision"], row["Recall"], row["F1Score"]) == (0.75, 0.5625, 0.75, 0.6429)


def test_hashed_counts_sum_to_tokens(spark, small_dir):
    rows, _ = model_jobs.training_set(spark, small_dir)
    tf = features.hashed_term_frequency(rows).groupBy("review_id").agg(F.sum("tf").alias("s"))
    joined = rows.join(tf, "review_id", "left").select("number_of_tokens", F.coalesce("s", F.lit(0.0)).alias("s"))
    assert joined.filter(F.col("s") != F.col("number_of_tokens")).count() == 0


def test_category_index_ties(spark):
    df = spark.createDataFrame([("c",), ("c",), ("b",), ("a",), (None,), ("",)], "SkuInfo string")
    got = {r["category"]: r["index"] for r in features.fit_category_index(df, "SkuInfo").collect()}
    assert got == {"(missing)": 0.0, "c": 1.0, "a": 2.0, "b": 3.0}


def test_large_lookup_join_path_matches_inline(spark, small_dir):
    from sentiloom.operators import normalize
    from sentiloom.plans import inputs

    cleaned = review_jobs.clean_reviews(spark, small_dir)
    table = read_table(spark, small_dir, "abbreviations")
    as_table = table.groupBy("original").agg(F.max_by("translation", "line_no").alias("translation"))
    args = (inputs.translations(spark, small_dir),)
    pairs = inputs.emoji_pairs(spark, small_dir)
    inline = normalize.normalize_text(cleaned, *args, inputs.abbreviation_map(spark, small_dir), pairs)
    joined = normalize.normalize_text(cleaned, *args, as_table, pairs)
    assert Counter(map(tuple, inline.collect())) == Counter(map(tuple, joined.collect()))

    normalised = inputs.normalized_reviews(spark, small_dir)
    lex = read_table(spark, small_dir, "lemma_lexicon")
    a, _ = features.build_training_rows(normalised, inputs.lemma_map(spark, small_dir))
    b, _ = features.build_training_rows(normalised, lex)

    def key(r):
        return tuple(tuple(v) if isinstance(v, list) else v for v in r)

    assert Counter(map(key, a.collect())) == Counter(map(key, b.collect()))


def test_translate_misses_batch_hook(spark):
    from sentiloom.operators import normalize

    misses = spark.createDataFrame([("Hitam",), ("Merah",), ("Hitam",), (None,)], "source_text string")

    def fake_translator(texts):
        # made up for the test: stands in for a translation service
        return [f"en:{t}" for t in texts]

    got = {r["source_text"]: r["english"] for r in normalize.translate_misses(misses, fake_translator).collect()}
    assert got == {"Hitam": "en:Hitam", "Merah": "en:Merah"}


def test_sql_over_views_with_parameters(spark, small_dir):
    df = review_jobs.sql_over_views(spark, small_dir, "SELECT count(*) AS n FROM cleaned_reviews WHERE StarCount = :s",
                                    args={"s": 5})
    expect = review_jobs.clean_reviews(spark, small_dir).filter("StarCount = 5").count()
    assert df.first()["n"] == expect


def test_approx_distinct_reviewers_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = review_jobs.approx_distinct_reviewers(spark, d).first()["reviewers"]
    exact = read_table(spark, d, "review_rows").select("Name").dropna().distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_token_quantiles_rank_tolerance(spark, small_dir):
    rows = model_jobs.training_tokens(spark, small_dir).select("Sentiment", "number_of_tokens").collect()
    got = {r["Sentiment"]: r for r in model_jobs.approx_token_quantiles(spark, small_dir).collect()}
    for label in {r["Sentiment"] for r in rows}:
        values = sorted(r["number_of_tokens"] for r in rows if r["Sentiment"] == label)
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)  # 1-based rank of the exact quantile
            slack = int(0.01 * n)
            allowed = set(values[max(0, target - 1 - slack): min(n, target + slack)])
            assert got[label][col] in allowed


def test_graph_laws(spark, small_dir):
    built = layout_jobs.graph_build(spark, small_dir)
    counts = {r["label"]: r["count"] for r in layout_jobs.graph_node_counts(spark, small_dir).collect()}
    normalised = review_jobs.normalize_text(spark, small_dir)
    products = {r[0] for r in normalised.select("SkuInfo").dropna().distinct().collect()}
    assert counts["Product"] == len(products) == built.select("skuInfo").distinct().count()
    assert counts["Review"] == built.count() == built.select("review_id").distinct().count()
    assert layout_jobs.graph_flatten(spark, small_dir).count() == built.count()


def test_emoji_order_decides_what_is_left(spark, odd_dir, monkeypatch):
    """Made-up reviews with emoji; then the difference turns one normalised table into the other."""
    texts = ["good 👍", "👍", "naïve", "plain", "a 👍 the"]
    cleaned = spark.createDataFrame([(i, None, t, "x", None, 5) for i, t in enumerate(texts)],
                                    "review_id long, Name string, Review string, SkuInfo string, Date date, StarCount int")
    with monkeypatch.context() as given:
        given.setattr(inputs, "cleaned_reviews", lambda *_: cleaned)
        given.setattr(inputs, "emoji_pairs", lambda *_: [("👍", "thumbsup")])
        found = {texts[r[0]]: tuple(r)[1:] for r in review_jobs.emoji_order_impact(spark, odd_dir).collect()}
    assert found == {"good 👍": ("good", "good thumbsup"), "👍": (None, "thumbsup"), "naïve": ("na ve", "nave"), "a 👍 the": ("", "thumbsup")}

    text = lambda df: {r["review_id"]: r["Review"] for r in df.collect()}
    changed = {r[0]: r[2] for r in review_jobs.emoji_order_impact(spark, odd_dir).collect()}
    merged = text(review_jobs.normalize_text(spark, odd_dir)) | changed
    assert changed and {k: v for k, v in merged.items() if v is not None} == text(inputs.normalized_reviews(spark, odd_dir, emoji_first=True))
