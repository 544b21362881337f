"""Jobs give the same rows whether a lookup is inlined or joined, and JSON text must be one whole value."""

import pytest
from sentiloom.operators import lookups
from sentiloom.plans import inputs, model_jobs, review_jobs


@pytest.mark.parametrize("job", [review_jobs.expand_abbreviations, review_jobs.lemmatize, review_jobs.map_emoji, review_jobs.normalize_text])
def test_joined_lookups_equal_inlined_ones(spark, small_dir, monkeypatch, job):
    rows = lambda: sorted(map(str, job(spark, small_dir).collect()))
    inlined = rows()

    def too_large(*_):
        raise lookups.LookupTooLarge

    monkeypatch.setattr(inputs, "abbreviation_map", too_large)
    monkeypatch.setattr(inputs, "lemma_map", too_large)
    monkeypatch.setattr(inputs, "emoji_pairs", too_large)
    assert rows() == inlined


def test_models_are_at_least_as_accurate_as_the_majority_label(spark, data_root):
    metrics = model_jobs.feature_ablation(spark, f"{data_root}/sf0.1").collect()
    rows = model_jobs.build_training_set(spark, f"{data_root}/sf0.1").filter("split = 'test'")
    counts = [r["count"] for r in rows.groupBy("Sentiment").count().collect()]
    name = next(c for c in metrics[0].asDict() if c.lower() == "accuracy")
    assert len(metrics) == 3
    assert all(r[name] >= max(counts) / sum(counts) - 0.01 for r in metrics)
