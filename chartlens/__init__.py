"""chartlens: Spark-native analytics for daily per-market ranking charts.

The package is organised by role:

* ``sources``   - typed readers for the chart tables, CSV feed ingest, result sinks.
* ``functions`` - column expressions shared by many jobs (release dates, Unicode trim,
                  finite values, NumPy-compatible rounding, p-values on one scalar).
* ``operators`` - DataFrame-in, DataFrame-out building blocks: cleaning, filters, ranking,
                  profiling, time roll-ups, correlation, two-sample tests, ordered
                  (row-position) operators, sampling, per-track roll-ups and models.
* ``plans``     - named jobs ``job(spark, tables_dir) -> DataFrame`` composed from operators;
                  each answers one analytics question over the chart tables.
* ``streaming`` - Structured Streaming jobs that keep the canonical table and period
                  counts current as rows arrive.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle chartlens functions by value so Python workers need not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
