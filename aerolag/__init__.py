"""aerolag: flight on-time records to arrival-delay models, on Spark.

The package is organised by the kind of work:

- ``layout``     the 29-column on-time record layout and column roles
- ``sources``    readers: parquet tables, raw landing CSV lines and files
- ``functions``  column expressions (clock times, day parts, weekday names, date keys)
- ``operators``  DataFrame -> DataFrame steps: cleaning, profiling, reports, lookups, feed
- ``ml``         examples, frequency codes, means, regression, trees and tuning
- ``plans``      composed jobs taking ``(spark, data_dir)``
- ``streaming``  Structured Streaming jobs over the correction feed
"""

__version__ = "0.1.0"
