"""The standard run these jobs default to: exchange, index, macro series and dates.

Every job takes these as keyword arguments; the defaults describe the
benchmark run over the bundled sample tables.
"""

from __future__ import annotations

import datetime as dt

from tickcast.config import RunSettings

EXCHANGE = "ZQX"
INDEX_NAME = "ZQX COMPOSITE"
INSTITUTION = "Reserve Authority of Veldia"
INTEREST_TYPE = "repo"
INFLATION_TYPE = "CPI - YoY - General"
HORIZONS = "5,10,30"
MONTHS = 12
AS_OF = dt.date(2020, 6, 30)
RUN_START = dt.date(2020, 6, 1)
RUN_END = dt.date(2020, 6, 30)


def settings(start=RUN_START, end=RUN_END, horizons=HORIZONS, model: str = "ridge",
             exchange: str = EXCHANGE, index_name: str = INDEX_NAME, months: int = MONTHS,
             code: str | None = None, inflation_fill: str = "backward") -> RunSettings:
    return RunSettings(
        start=start, end=end, horizons=horizons, exchange=exchange, index_name=index_name,
        months=months, model=model, code=code, institution=INSTITUTION,
        interest_type=INTEREST_TYPE, inflation_type=INFLATION_TYPE, inflation_fill=inflation_fill,
    )
