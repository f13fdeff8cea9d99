"""Plan checks: filters reach the scan, columns are pruned, dedup aggregates before the shuffle,
and feature building stays inside the JVM (no Python UDF)."""

import contextlib
import io

from tickcast.sources.tables import Tables
from tickcast.plans import candles, features, quality, reads


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_window_filters_reach_the_scan(spark, sf001):
    p = plan(reads.security_price_window(spark, sf001))
    assert "EqualTo(exchange,ZQX)" in p
    assert "GreaterThanOrEqual(date,2019-06-01)" in p and "LessThanOrEqual(date,2020-06-30)" in p
    assert "EqualTo(status,Active)" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(reads.active_securities(spark, sf001).select("code"))
    scans = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("listed_on" not in s for s in scans)


def _node_numbers(p: str, needle: str) -> list[int]:
    """Numbers of the plan nodes (listed bottom-up in the details) whose details contain ``needle``."""
    import re

    out, current = [], None
    for line in p.splitlines():
        m = re.match(r"^\((\d+)\) (\w+)", line)
        if m:
            current = (int(m.group(1)), m.group(2))
            if needle == m.group(2):
                out.append(current[0])
        elif current and needle in line:
            out.append(current[0])
    return out


def test_dedup_aggregates_partially_before_the_shuffle(spark, sf001):
    p = plan(quality.ingest_bars(Tables(spark, sf001).security_prices, quality.SECURITY_KEY, quality.CLEAN_BAR_COLUMNS).clean)
    partial = _node_numbers(p, "partial_min")
    shuffles = _node_numbers(p, "Exchange")
    assert partial and shuffles and min(partial) < min(shuffles)


def test_feature_and_candle_plans_have_no_python_udf(spark, sf001):
    for df in (features.return_design_matrix(spark, sf001), candles.classify_candles_literal(spark, sf001),
               features.regressor_table(spark, sf001)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "InPandas" not in p
        assert "Window" in p
