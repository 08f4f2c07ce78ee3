"""Named queries: each takes a SparkSession and the extracts directory, and returns a DataFrame.

Queries that run a job use a new directory under `spark.checkpoint.dir` and return the output
written there. To run the same job on a persistent mart, use `jobmart.plans`, `jobmart.streaming`
or the command line. The `sql` directory holds reference SQL used to validate the queries.
"""
