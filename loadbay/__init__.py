"""loadbay: a config-driven loader that lands delivered files in analytics tables.

Each row of a config table names a source folder, a key, a load strategy and a
target table.  A load reads the source as a DataFrame, rejects rows without a
key, keeps the last row per key, reports schema drift, writes the target by full
refresh, append or keyed upsert, advances a high-water mark and records the run
in an audit table.  Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Readers and writers run small Python helpers on executors (for example the
    header probe of the CSV reader); shipping them by value means executors need
    no installed copy of the package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
