"""Fixtures for the corpus tests."""

import pytest

from tests.llm.support import split_corpus_for_scale
from tillwise.llm import corpus


@pytest.fixture
def at_scale(spark):
    """Run the test inside the `split_corpus_for_scale` context."""
    with split_corpus_for_scale(spark):
        yield


@pytest.fixture
def plans(monkeypatch, capsys):
    """Capture the physical plan of every DataFrame that operators materialize during a test."""
    captured_plans = []
    materialize = corpus.materialize

    def explain_and_materialize(df):
        capsys.readouterr()
        df.explain()
        captured_plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    return captured_plans
