"""Stream tables on a small feed of bars made up for the test."""

import datetime as dt
import os

from tickcast.sources.schemas import SECURITY_PRICES
from tickcast.streaming import bars as sb
from tickcast.streaming.tables import FILES_PER_PARTITION

DAYS = [dt.date(2020, 1, 30) + dt.timedelta(days=i) for i in range(4)]


def bar(row_id, code, day, close=10.0):
    values = dict(row_id=row_id, exchange="ZQX", code=code, isin=None, date=day, open=10.0, high=12.0, low=9.0, close=close,
                  volume=1, ingested_at=dt.datetime(2020, 2, 10))
    return tuple(values[f.name] for f in SECURITY_PRICES.fields)


def add(spark, feed, rows):
    spark.createDataFrame(rows, SECURITY_PRICES).coalesce(1).write.mode("append").parquet(feed)


def data_files(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def test_a_month_of_labels_is_kept_in_few_files(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), sb.StreamPaths(str(tmp_path / "stream"))
    add(spark, feed, [bar(40 * i + j, f"C{j}", day) for i, day in enumerate(DAYS) for j in range(40)])
    sb.clean_bars_stream(spark, sb.bar_feed(spark, feed), paths, on_batch=sb.relabel_patterns(spark, paths),
                         require_order=False).awaitTermination()
    assert spark.read.parquet(paths.table("patterns")).count() == 160
    assert len(data_files(paths.table("patterns"))) <= 2 * FILES_PER_PARTITION


def test_a_resent_bar_neither_replaces_the_stored_one_nor_counts_as_a_change(spark, tmp_path):
    feed, paths, changes = str(tmp_path / "feed"), sb.StreamPaths(str(tmp_path / "stream")), []
    run = lambda: sb.clean_bars_stream(spark, sb.bar_feed(spark, feed), paths, on_batch=lambda b, *_: changes.append(b.count())) \
        .awaitTermination()
    add(spark, feed, [bar(1, "A", DAYS[0]), bar(2, "A", DAYS[1], close=None)])
    run()
    add(spark, feed, [bar(3, "A", DAYS[0], 11.0), bar(4, "A", DAYS[1], 11.0)])
    run()
    assert sorted((r.row_id, r.close) for r in sb.read_clean_bars(spark, paths).collect()) == [(1, 10.0), (4, 11.0)]
    assert changes == [1, 1]


def test_a_price_version_in_two_batches_is_one_version(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), sb.StreamPaths(str(tmp_path / "stream"))
    for rows in ([bar(1, "A", DAYS[0]), bar(2, "A", DAYS[1])], [bar(3, "A", DAYS[0]), bar(4, "A", DAYS[1], 11.0)]):
        add(spark, feed, rows)
        query = sb.quality_stream(spark, sb.bar_feed(spark, feed), paths)
        query.awaitTermination()
        assert not query.lastProgress or not query.lastProgress["stateOperators"]  # earlier batches are in the table only
    report = sb.quality_report(spark, paths).first()
    assert (report.row_count, report.repeat_rows, report.restated_dates) == (4, 2, 1)


def test_realised_scores_of_a_month_are_kept_in_few_files(spark, tmp_path):
    from tickcast.sources.schemas import TABLES
    from tickcast.streaming.scores import realised_hook

    feed, paths = str(tmp_path / "feed"), sb.StreamPaths(str(tmp_path / "stream"))
    levels = [dict(row_id=i, exchange="ZQX", index_name="I", date=day, open=10.0, high=12.0, low=9.0, close=10.0) for i, day in enumerate(DAYS)]
    index = spark.createDataFrame([tuple(r[f.name] for f in TABLES["index_levels"].fields) for r in levels], TABLES["index_levels"])
    add(spark, feed, [bar(40 * i + j, f"C{j}", day, 10.0 + i) for i, day in enumerate(DAYS) for j in range(40)])
    hook = realised_hook(paths, index, "ZQX", "I", DAYS[0], DAYS[-1], (1,))
    sb.clean_bars_stream(spark, sb.bar_feed(spark, feed), paths, on_batch=hook, require_order=False).awaitTermination()
    assert spark.read.parquet(paths.table("realised_scores")).count() == 120
    assert len(data_files(paths.table("realised_scores"))) <= 2 * FILES_PER_PARTITION


def test_scores_of_a_day_are_replaced_by_key_and_kept_in_few_files(spark, tmp_path):
    from tickcast.streaming.scores import SCORE_KEY
    from tickcast.streaming.tables import upsert_keyed

    table = str(tmp_path / "scores")
    for score, codes in ((1.0, 40), (2.0, 20), (2.0, 20)):
        rows = [(f"C{c}", day, 5, score) for c in range(codes) for day in DAYS]
        upsert_keyed(spark, spark.createDataFrame(rows, "code string, as_of date, horizon int, score double"), table, SCORE_KEY, "as_of")
    assert {r.score: r["count"] for r in spark.read.parquet(table).groupBy("score").count().collect()} == {1.0: 80, 2.0: 80}
    assert len(data_files(table)) <= len(DAYS) * FILES_PER_PARTITION
