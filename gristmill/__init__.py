"""gristmill: batch jobs for daily weather summaries, text collections and file
formats, written as plain PySpark DataFrame transformations.

Subpackages:

* ``functions`` - column expressions (fixed-width parsing, CSV fields, tokens).
* ``sources``   - readers and writers for text, whole files, SequenceFile, Avro
  and Parquet.
* ``operators`` - DataFrame-to-DataFrame transforms: parsing, joins,
  aggregations, sketches, layout and file maintenance.
* ``plans``     - end-to-end jobs over a folder of tables or over raw files,
  with a command line entry point.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks (Arrow batch functions,
# pandas UDFs) travel to the executors by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
