"""Runs with named models: days and series are independent, saved models go on, scores and errors are stored."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from tickcast.models.ensembles import Boosting, Forest
from tickcast.models.network import MLPRegressor
from tickcast.operators.grouped import Forecaster
from tickcast.plans import models, standard
from tickcast.plans.scoring import RunInputs, daily_ridge_scores
from tickcast.sources.schemas import FORECAST_SCORES
from tickcast.sources.tables import Tables

FIRST, LAST = dt.date(2020, 6, 28), dt.date(2020, 6, 30)


def days(first, last, model="mlp"):
    return standard.settings(start=first, end=last, model=model)


def equal(a, b, tol=1e-9):
    ok, why = rows_equal(a.collect(), b.collect(), tol=tol)
    assert ok, why


@pytest.mark.parametrize("forecaster, name", [
    (Forecaster(lambda seed: MLPRegressor(seed=seed), level=True, continued=True), "mlp"),
    (Forecaster(lambda: Forest(21, 10), continued=True), "random_forest"),
    (Forecaster(lambda: Boosting(20, 0.1, 4, 1.0), continued=True), "regularised_boost")])
def test_runs_that_share_saved_models_equal_one_run(spark, sf001, tmp_path, forecaster, name):
    tables, path = Tables(spark, sf001), str(tmp_path / "models")
    run = lambda first, last, saved=None: models.scored_run(RunInputs(tables, days(first, last, name)), name, forecaster, saved)
    whole = run(FIRST, LAST)
    parts = run(FIRST, FIRST, path).unionByName(run(FIRST + dt.timedelta(days=1), LAST, path))
    equal(whole, parts)
    saved = spark.read.schema(models.SAVED_MODELS).parquet(path)
    before = saved.count()
    again = run(LAST, LAST, path)
    equal(again, whole.filter(F.col("as_of") == F.lit(LAST)))
    assert spark.read.schema(models.SAVED_MODELS).parquet(path).count() == before
    assert {r.first_fit_as_of for r in whole.collect()} == {FIRST}


def test_each_day_and_model_stands_alone(spark, sf001):
    tables = Tables(spark, sf001)
    both = models.model_scores(tables, days(FIRST, LAST), ["poly_ridge", "arima"])
    alone = [models.model_scores(tables, days(LAST, LAST, name)) for name in ("poly_ridge", "arima")]
    equal(both.filter(F.col("as_of") == F.lit(LAST)), alone[0].unionByName(alone[1]), tol=1e-6)


def test_the_index_does_not_touch_the_securities(spark, sf001):
    tables = Tables(spark, sf001)

    class OtherIndex(Tables):
        @property
        def index_levels(self):
            high = F.col("high") * (1 + F.dayofmonth("date") / 100)
            return tables.index_levels.withColumn("high", high).withColumn("close", high)

    settings = days(LAST, LAST, "extra_trees")
    scores = [models.model_scores(t, settings) for t in (tables, OtherIndex(spark, sf001))]
    equal(*(s.select("code", "horizon", "security_return") for s in scores))
    assert scores[0].select("index_return").distinct().exceptAll(scores[1].select("index_return").distinct()).count() > 0


def test_scores_and_errors_are_saved(spark, sf001, tmp_path):
    path = str(tmp_path / "store")
    scores = daily_ridge_scores(spark, sf001, store_path=path)
    stored = spark.read.schema(FORECAST_SCORES).parquet(path)
    flat = stored.select("code", "model", F.explode("periods").alias("period", "v")).select("code", "model", "period", "v.score")
    equal(flat, scores.filter("status = 'ok'").select("code", "model", "period", "score"))

    class Broken:
        def fit(self, X, y):
            raise KeyError("made up for this test")

    inputs = RunInputs(Tables(spark, sf001), days(LAST, LAST))
    paths = models.model_paths(inputs, Forecaster(Broken)).collect()
    assert paths and all(r.path is None and r.error == "KeyError: 'made up for this test'" for r in paths)


def test_unknown_model_is_refused_before_reading(spark):
    with pytest.raises(ValueError, match="unknown model"):
        models.model_scores(Tables(spark, "/no/such/folder"), days(LAST, LAST), ["ridge", "oracle"])


def test_second_run_continues_the_first(spark, sf001):
    rows = models.continue_saved_models(spark, sf001).collect()
    assert rows and all(r.as_of == standard.AS_OF for r in rows)
    assert {(r.first_fit_as_of, r.trained_through) for r in rows if r.status == "ok"} == \
        {(standard.AS_OF - dt.timedelta(days=1),) * 2}
