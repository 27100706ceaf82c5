"""Built-in jobs. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Jobs that write tables use a temporary mart and return the data read back from it.
To maintain a persistent mart, call the pipelines in :mod:`starmill.plans` with your own ``Mart``.
"""
