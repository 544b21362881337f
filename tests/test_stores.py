"""Jobs that merge into stored tables: merging again adds nothing, and what isn't touched stays."""

import json

from pyspark.sql import functions as F
from sentiloom.plans import layout_jobs, message_jobs
from sentiloom.session import read_table
from sentiloom.sources.keyed_store import KeyedStore


def test_exported_documents_are_replaced_by_id(spark, small_dir, scratch):
    first = {r["_id"]: r for r in layout_jobs.document_export(spark, small_dir, scratch).collect()}
    store = KeyedStore(spark, scratch, "_id", layout_jobs.layouts.DOCUMENT_SCHEMA, fmt="json")
    some = min(first)
    store.merge(store.rows().filter(F.col("_id") == some).withColumn("Review", F.lit("changed")), "true")
    assert {r["_id"]: r["Review"] for r in store.rows().collect()}[some] == "changed"
    assert {r["_id"]: r for r in layout_jobs.document_export(spark, small_dir, scratch).collect()} == first


def relabelled(body):
    """The labels that a document should have, by plain Python; null if it isn't one JSON object."""
    try:
        document = json.loads(body)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    whole = lambda v: v if type(v) is int and -2**31 <= v < 2**31 else None
    stars = document.get("StarCount")
    if isinstance(stars, str):
        stars = int(stars) if stars.isascii() and stars.isdigit() else None
    stars = whole(stars)
    label = 2 if stars in (4, 5) else 1 if stars == 3 else 0
    old = whole(document.get("Sentiment"))
    kept = type(document.get("StarCount")) is type(stars) and document.get("StarCount") == stars
    return stars, old, label, not (kept and old == label)


def test_repair_changes_only_wrong_labels(spark, odd_dir, scratch):
    given = {r["doc_id"]: r["body"] for r in read_table(spark, odd_dir, "review_documents").collect()}
    found = {r[0]: tuple(r)[1:] for r in layout_jobs.repair_document_labels(spark, odd_dir, scratch).collect()}
    assert found == {k: relabelled(b) for k, b in given.items() if relabelled(b)}
    stored = {r["doc_id"]: r["body"] for r in KeyedStore(spark, scratch, "doc_id", "doc_id STRING, body STRING").rows().collect()}
    assert stored.keys() == given.keys() and any(row[-1] for row in found.values())
    for doc_id, body in given.items():
        if doc_id in found and found[doc_id][-1]:
            labels = {"StarCount": found[doc_id][0], "Sentiment": found[doc_id][2]}
            assert json.loads(stored[doc_id]) == json.loads(body) | labels
        else:
            assert stored[doc_id] == body
    again = layout_jobs.repair_document_labels(spark, odd_dir, scratch)
    assert again.count() == len(found) and not again.filter("changed").count()


def right_topic(value):
    try:
        message = json.loads(bytes(value).decode()) if value is not None else None
    except ValueError:
        return "reviewsDeadLetter"
    if not isinstance(message, dict):
        return "reviewsDeadLetter"
    return ("positiveReviews" if "Positive Review" in message else "negativeReviews" if "Negative Review" in message else "reviewsDeadLetter")


def test_stray_messages_are_published_once(spark, odd_dir, scratch):
    given = {tuple(r)[:3]: r[3] for r in read_table(spark, odd_dir, "topic_messages").select(
        "topic", "partition_id", "msg_offset", "msg_value").collect()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in message_jobs.reroute_messages(spark, odd_dir, scratch).collect()}
    assert found == {k: (right_topic(v), v) for k, v in given.items() if right_topic(v) != k[0]} and found
    message_jobs.reroute_messages(spark, odd_dir, scratch)
    for topic in ("positiveReviews", "negativeReviews", "reviewsDeadLetter"):
        stored = KeyedStore(spark, f"{scratch}/{topic}", "message", "message STRING, msg_value BINARY").rows().collect()
        assert sorted(tuple(json.loads(r["message"]).values()) for r in stored) == sorted(k for k, v in found.items() if v[0] == topic)
