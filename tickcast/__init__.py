"""tickcast: forecast how securities perform against their market index, as Spark jobs.

Every public function maps DataFrames to DataFrames. Raw tables are read with
declared schemas (``tickcast.sources``), cleaned and aligned to a daily calendar
(``tickcast.operators``), turned into features and model forecasts, and scored
relative to the index (``tickcast.plans``). ``tickcast.streaming`` keeps the
clean tables and scores current as bars arrive.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions inside Python UDF closures.

    Executors then need no installed copy of the package; a cluster that does
    install it (or receives it with ``--py-files``) works the same way.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
