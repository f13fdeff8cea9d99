"""The forecast store: latest saves, merges by key, flattening and nesting of horizon maps.

Keys include ``isin``, which may be null; grouping treats nulls as equal and
joins use null-safe equality, so a null isin is a key value like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.functions.dates import period_label
from tickcast.sources.schemas import FORECAST_KEY, FORECAST_SCORES

STORE_COLUMNS = [f.name for f in FORECAST_SCORES.fields]
REALISED_KEY = ["exchange", "index_name", "code", "as_of"]


def latest_per_key(store: DataFrame, key=FORECAST_KEY) -> DataFrame:
    """One row per key: the save with the latest ``updated_at`` (equal saves are identical copies)."""
    key = list(key)
    rest = [c for c in store.columns if c not in key and c != "updated_at"]
    agg = store.groupBy(*key).agg(
        F.max("updated_at").alias("updated_at"),
        F.max_by(F.struct(*rest), "updated_at").alias("_r"),
    )
    return agg.select(*[F.col(c) if c in key or c == "updated_at" else F.col("_r").getField(c).alias(c)
                        for c in store.columns])


def merge_by_key(store: DataFrame, batch: DataFrame, key=FORECAST_KEY) -> DataFrame:
    """Upsert: batch rows replace every store row of their key; other rows stay exactly as stored.

    The anti join is null-safe on every key column. Batch keys must be unique.
    """
    key = list(key)
    bk = batch.select(*[F.col(c).alias(f"_k_{c}") for c in key]).distinct()
    cond = [store[c].eqNullSafe(bk[f"_k_{c}"]) for c in key]
    kept = store.join(bk, cond, "left_anti")
    return kept.unionByName(batch.select(*store.columns))


def flatten_periods(df: DataFrame, id_columns) -> DataFrame:
    """One row per stored row and entry of its ``periods`` map (none for a null or empty map)."""
    exploded = df.select(*id_columns, F.explode("periods").alias("period", "_v"))
    fields = [f.name for f in df.schema["periods"].dataType.valueType.fields]
    return exploded.select(*id_columns, "period", *[F.col("_v").getField(f).alias(f) for f in fields])


def nest_periods(rows: DataFrame, key, value_fields, horizon_col: str = "horizon") -> DataFrame:
    """Fold horizon rows into one row per key with a ``periods`` map keyed ``'5D'``, ``'10D'``..."""
    entry = F.struct(period_label(F.col(horizon_col)).alias("k"),
                     F.struct(*[F.col(f) for f in value_fields]).alias("v"))
    grouped = rows.groupBy(*key).agg(F.collect_list(F.struct(F.col(horizon_col).alias("h"), entry.alias("e")))
                                     .alias("_entries"))
    ordered = F.transform(F.array_sort("_entries"), lambda x: x["e"])
    return grouped.select(*key, F.map_from_entries(ordered).alias("periods"))


def scores_to_store_rows(scores: DataFrame, updated_at) -> DataFrame:
    """Scored rows (status ok) to store rows: one per security, as-of date and model, with a period map."""
    ok = scores.filter(F.col("status") == "ok")
    nested = nest_periods(ok, ["exchange", "index_name", "code", "isin", "as_of", "model"],
                          ["target_date", "index_return", "security_return", "score"])
    return nested.select("exchange", "index_name", "code", "isin", "as_of", "model",
                         updated_at.alias("updated_at"), "periods")
