"""Native jobs stay in the JVM: no Python evaluation node in their plans."""

import pytest

from sentiloom.plans import inputs, review_jobs
from sentiloom.session import read_table
from sentiloom.sources import layouts
from sentiloom.streaming import predictions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda spark, d: review_jobs.sentiment_share_report(spark, d),
    lambda spark, d: inputs.normalized_reviews(spark, d, materialize=False),
    lambda spark, d: layouts.kv_records(inputs.cleaned_reviews(spark, d)),
    lambda spark, d: predictions.topic_messages(read_table(spark, d, "review_predictions")),
    lambda spark, d: review_jobs.tokenize(spark, d),
], ids=["share_report", "normalize", "kv_records", "topic_messages", "tokenize"])
def test_no_python_in_native_plans(spark, small_dir, build):
    plan = physical_plan(build(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_deduplication_combines_before_the_shuffle(spark, small_dir):
    plan = physical_plan(inputs.cleaned_reviews(spark, small_dir))
    assert "partial_min" in plan
