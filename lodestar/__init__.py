"""lodestar: a PySpark engine that loads and refreshes a sales star schema.

The package reads the operational sales extracts (and files, databases, workbooks
or JSON APIs), cleans and joins them into six dimensions and one sales fact, and
publishes the results to warehouse tables, all as distributed Spark jobs over
DataFrames.

Subpackages:

- ``sources``   readers: Parquet extracts with declared schemas, JDBC, CSV, Excel, REST.
- ``functions`` column expressions: NULL defaults, text cleaning, JSON unpacking.
- ``operators`` reusable DataFrame operators: lookup joins, version handling, hierarchy
  walks and sampling.
- ``plans``     the star models, reports, data-quality audits and load jobs.
- ``sinks``     table writes: append by name, staged replace, truncate, scripts, JDBC.
- ``streaming`` Structured Streaming versions of the line-level loads.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (pandas UDFs, mapInPandas decoders, fetchers) are
# shipped with each task by value, so executors need no copy of this package on
# their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config"]
