"""tessera: composable PySpark analytics.

Plain functions that take DataFrames and column names and return DataFrames or
fitted ``pyspark.ml`` models. Subpackages:

* ``sources``   - typed readers and writers for files and tables
* ``functions`` - column expressions (money, dates, text, nested data)
* ``operators`` - relational, window, profiling, text, model and graph operators
* ``streaming`` - Structured Streaming counts over message logs
* ``plans``     - end-to-end jobs for the retail, clickstream, device, flight,
  music, rating, tweet and document domains
"""

__version__ = "0.1.0"
