"""Saving a backtest block replaces only what the run covers, and journals only that."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickcast.models.linear import PolyRidgeModel, expand
from tickcast.plans import standard
from tickcast.plans.backtest import JOURNAL_SCHEMA, completed_dates, run_scope
from tickcast.plans.store import upsert_scores
from tickcast.sources.schemas import FORECAST_SCORES
from tickcast.sources.tables import read_if_present

DAY, STAMP = dt.date(2020, 6, 1), dt.datetime(2020, 6, 2)


def rows(spark, *keys):
    return spark.createDataFrame([(e, e + " COMPOSITE", code, None, DAY, "ridge", STAMP, {}) for e, code in keys], FORECAST_SCORES)


def saved(spark, path):
    return {(r.exchange, r.code) for r in spark.read.schema(FORECAST_SCORES).parquet(path).collect()}


def test_other_exchanges_and_codes_survive(spark, tmp_path):
    path, scope = str(tmp_path / "store"), ["exchange", "index_name", "model", "as_of"]
    upsert_scores(spark, rows(spark, ("ZMB", "1"), ("ZMB", "2")), path, replace=scope)
    upsert_scores(spark, rows(spark, ("ZQX", "1"), ("ZQX", "2")), path, replace=scope)
    assert saved(spark, path) == {("ZMB", "1"), ("ZMB", "2"), ("ZQX", "1"), ("ZQX", "2")}
    upsert_scores(spark, rows(spark, ("ZQX", "1")), path, replace=[*scope, "code"])
    assert len(saved(spark, path)) == 4
    upsert_scores(spark, rows(spark, ("ZQX", "1")), path, replace=scope)
    assert saved(spark, path) == {("ZMB", "1"), ("ZMB", "2"), ("ZQX", "1")}


def test_one_code_completes_no_date_for_the_full_run(spark, tmp_path):
    path = str(tmp_path / "journal")
    one, full = standard.settings(start=DAY, end=DAY, code="900001"), standard.settings(start=DAY, end=DAY)
    assert completed_dates(spark, path, one) == set()
    schema = StructType(JOURNAL_SCHEMA.fields[:-1])
    spark.createDataFrame([(*run_scope(one).values(), DAY)], schema).withColumn("completed_at", F.current_timestamp()) \
         .write.parquet(path)
    assert completed_dates(spark, path, one) == {DAY}
    assert completed_dates(spark, path, full) == set()
    other_rates = standard.settings(start=DAY, end=DAY, code="900001", inflation_fill="forward")
    assert completed_dates(spark, path, other_rates) == set()


def test_only_a_missing_path_counts_as_no_store(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none"), FORECAST_SCORES) is None
    with pytest.raises(Exception):
        read_if_present(spark, "nosuchscheme://x/y", FORECAST_SCORES)


def test_polynomial_terms_are_standardised_after_expansion():
    rng = np.random.default_rng(3)
    x, y = rng.normal(2, 1, (60, 2)), rng.normal(size=60)
    model = PolyRidgeModel(alpha=1e-2).fit(x, y)
    terms = expand(x, model.terms_)
    z = (terms - terms.mean(axis=0)) / np.where(terms.std(axis=0) > 0, terms.std(axis=0), 1)
    weights = np.linalg.solve(z.T @ z + 1e-2 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    assert np.allclose(model.predict(x), y.mean() + z @ weights, atol=1e-6)
