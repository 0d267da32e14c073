"""Ready-to-run jobs: each takes ``(spark, folder)``, reads the input tables stored
as ``<folder>/<table>.parquet`` and returns the job's result as a DataFrame.

The jobs are thin: they read tables and call the operators and plans of this
package, then fix the output columns.  Jobs that must leave tables behind
(quarantines, written records, queues) write them under the shared folder
named by ``spark.checkpoint.dir``."""
