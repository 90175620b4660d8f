"""All jobs and reports, exposed as functions of (spark, data_dir) over the tables of a `Dataset`.

Queries write any output to a new folder under `spark.checkpoint.dir`, so they are safe for
trial runs. To choose the output paths, call the jobs in `casewatch.plans` and
`casewatch.streaming` directly.
"""
