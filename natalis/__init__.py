"""natalis: facility profiles and segments from birth-registry records, on Spark.

The package turns record-level birth files, a paged facility-registry extract and
municipal reference tables into a linked facility-year panel, describes it, and
clusters the facilities. Every operator is a DataFrame function whose work runs on
Spark executors; only model-sized state (cluster centres, medoids, tree nodes)
ever reaches the driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Executors then run the pandas steps without the package installed on them.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
