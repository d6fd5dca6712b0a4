"""The fatality model: held-out ranking quality, calibration, and no outcome columns as features."""

from __future__ import annotations

import pandas as pd

from roadlens.operators import model as M
from roadlens.sources.tables import CrashTables


def auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank(method="average")
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return float((ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


def test_held_out_quality(spark, sf001, tmp_path):
    t = CrashTables(spark, sf001)
    examples = M.person_examples(t.units, t.persons, t.charges)
    train, test = examples.randomSplit([0.7, 0.3], seed=11)
    model = M.fit_fatality_model(train)
    model.write().overwrite().save(str(tmp_path / "model"))
    from pyspark.ml import PipelineModel
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    scored = M.score_persons(reloaded, test).join(
        test.select("crash_id", "unit_nbr", "prsn_nbr", "killed"),
        ["crash_id", "unit_nbr", "prsn_nbr"]).toPandas()
    assert scored.score.between(0, 1).all()
    assert auc(scored.score, scored.killed) >= 0.65
    share = scored.killed.mean()
    assert abs(scored.score.mean() - share) <= 0.3 * share


def test_outcomes_are_not_features(spark, sf0001):
    t = CrashTables(spark, sf0001)
    examples = M.person_examples(t.units, t.persons, t.charges)
    assert not set(M.OUTCOME_COLUMNS) & set(examples.columns)
    assert examples.count() == examples.select("crash_id", "unit_nbr", "prsn_nbr").distinct().count()
