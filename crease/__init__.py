"""Ball-by-ball cricket analytics on Spark.

The package turns raw match documents into a deliveries table and builds
batting, bowling and fielding statistics, fantasy points, a points model and
batting studies from it. Every operator is a ``DataFrame -> DataFrame``
function; the ``plans`` modules wire operators to stored tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
