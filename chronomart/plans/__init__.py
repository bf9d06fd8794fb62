"""The sales mart's named queries: the library's operators and jobs, configured for employees and suppliers.

Each query takes a SparkSession and the location of the source tables. Queries that write also take a `target`
warehouse directory, which defaults to a new directory under `spark.checkpoint.dir`. A `.sql` file of the same
name next to a query provides an independent reference implementation, and the tests compare the two results.
"""
