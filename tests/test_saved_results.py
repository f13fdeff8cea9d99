"""What jobs leave behind: clean and quarantined rows, published stores, corrected scores and a year's errors."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import duck, rows_equal
from tickcast.plans import backtest, corrections, macro, models, quality, scoring, standard, store
from tickcast.sources.schemas import FORECAST_SCORES
from tickcast.sources.tables import Tables


def test_ingest_leaves_clean_and_bad_rows_and_counts(spark, odd, tmp_path):
    for name, job in (("security_prices", quality.ingest_security_prices), ("index_levels", quality.ingest_index_levels)):
        folder = str(tmp_path / name)
        clean = job(spark, odd, folder=folder).count()
        table = lambda part: spark.read.parquet(os.path.join(folder, part))
        counts = table("counts").first()
        bad = duck(odd).execute(f"""SELECT count(*), count(*) FILTER (NOT coalesce(least(open, high, low, close) > 0 AND high >= low
            AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL, false)) FROM {name}""").fetchone()
        assert (counts.rows_read, counts.rows_bad) == bad
        assert table("quarantine").filter("reason is not null").count() == counts.rows_bad > 0
        assert table("clean").count() == clean == counts.rows_clean == counts.rows_read - counts.rows_bad - counts.rows_repeated


def test_readers_get_the_store_published_last(spark, odd, tmp_path):
    root = str(tmp_path / "published")
    first = store.compact_forecast_store(spark, odd, root=root)
    again = first.filter("model = 'ridge'")
    store.publish_store(again, root)
    assert store.published_store(spark, root).count() == again.count() < first.count()


def test_scores_corrected_for_late_bars_are_corrected_once(spark, sf01, tmp_path):
    path = str(tmp_path / "store")
    Tables(spark, sf01).forecast_scores.write.partitionBy("as_of").parquet(path)
    before = spark.read.schema(FORECAST_SCORES).parquet(path).filter("model <> 'ridge'").count()
    rows = corrections.rescore_late_data(spark, sf01, store_path=path).collect()
    expected = duck(sf01).execute("""
        WITH s AS (SELECT code, as_of, max(updated_at) AS saved_at FROM forecast_scores
          WHERE exchange = 'ZQX' AND index_name = 'ZQX COMPOSITE' AND model = 'ridge'
            AND code IN (SELECT code FROM securities WHERE exchange = 'ZQX' AND status = 'Active') GROUP BY ALL),
        b AS (SELECT code, date, arg_min(ingested_at, row_id) AS ingested_at FROM security_prices
          WHERE exchange = 'ZQX' AND open > 0 AND high > 0 AND low > 0 AND close > 0 GROUP BY ALL)
        SELECT s.code, s.as_of, count(*) FROM s JOIN b ON b.code = s.code AND b.date BETWEEN s.as_of - 372 AND s.as_of
          AND b.ingested_at > s.saved_at GROUP BY ALL""").fetchall()
    assert expected and {(r.code, r.as_of, r.late_bars) for r in rows} == set(expected)
    one = rows[0]
    day = scoring.daily_ridge_scores(spark, sf01, as_of=one.as_of).filter((F.col("code") == one.code) & (F.col("horizon") == one.horizon)).first()
    assert abs(day.score - one.score) < 1e-9
    assert {r.status for r in corrections.rescore_late_data(spark, sf01, store_path=path).collect()} <= {"failed"}
    assert spark.read.schema(FORECAST_SCORES).parquet(path).filter("model <> 'ridge'").count() == before


def test_stopped_network_backtest_ends_as_if_it_had_not_stopped(spark, sf001, tmp_path):
    settings = standard.settings(start=dt.date(2020, 6, 27), end=dt.date(2020, 6, 30), model="mlp")
    tables, path, journal = Tables(spark, sf001), str(tmp_path / "store"), str(tmp_path / "journal")
    assert len(backtest.run_walk_forward(spark, tables, settings, path, journal, block_days=2, max_blocks=1)) == 2
    assert len(backtest.run_walk_forward(spark, tables, settings, path, journal, block_days=2)) == 2
    saved = backtest.flatten_run(spark.read.schema(FORECAST_SCORES).parquet(path), settings)
    whole = models.model_scores(tables, settings).filter("status = 'ok'").select(*saved.columns)
    ok, why = rows_equal(saved.collect(), whole.collect(), tol=1e-9)
    assert ok, why
