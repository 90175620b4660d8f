"""DataFrame transformations for case tables and their dimension tables.

Dimension tables are joined without a broadcast hint. Spark broadcasts those smaller than
`spark.sql.autoBroadcastJoinThreshold` and uses a shuffle join with skew handling for larger ones.
"""
