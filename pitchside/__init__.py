"""pitchside: a Spark warehouse for football injury histories and fantasy-league performance.

The package turns stored web pages of an injury site into raw injury rows, cleans those rows
into typed columns, links players to fantasy-league codes through a cascade of name rules,
scores injury risk by percentile and builds a star schema with repeatable surrogate keys.

Layout:

* ``sources``   – table readers with declared schemas, latest-page selection, sinks.
* ``functions`` – ``Column`` expressions (text, dates, seasons) and the HTML helper used
  inside the page extraction tasks.
* ``operators`` – reusable ``DataFrame -> DataFrame`` building blocks (gap-free ids, average
  rank percentile, name cascade, key checks, latest-version merges, graph iterations).
* ``plans``     – the named jobs, each a function of ``(spark, root)`` where ``root`` is the
  folder holding the input tables.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Functions of this package that run inside Spark tasks (page extraction, grouped pandas
    steps) are pickled by value, so executors need no installed copy of the package."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
