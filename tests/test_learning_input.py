"""Learners read their words several times, so these must be stored, not computed again each time."""

import pytest

from spanscope.plans import learning


class Fitted(Exception):
    """Ends a job where it would start to learn."""


@pytest.mark.parametrize(("job", "learner"), [("term_embeddings", "Word2Vec"), ("abstract_topics", "CountVectorizer")])
def test_learners_read_stored_words(spark, sf001, monkeypatch, job, learner):
    plans = []

    def fit(self, table, params=None):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        raise Fitted

    monkeypatch.setattr(getattr(learning, learner), "fit", fit)
    with pytest.raises(Fitted):
        getattr(learning, job)(spark, sf001)
    assert "Join" not in plans[0]
