"""Job entry points that take a SparkSession and an input directory and return a DataFrame.

Jobs that write output use a new directory under `spark.checkpoint.dir`. To write layers or tables
to a custom location, call the jobs in `obralens.plans` and `obralens.streaming` directly.
"""
