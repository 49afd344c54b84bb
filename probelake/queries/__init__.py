"""All jobs and reports with their default settings, exposed as functions of `(spark, sf_dir)`.

`sf_dir` is a directory of Parquet tables. Jobs write their output to a new directory under
`spark.checkpoint.dir`. Queries expressible in SQL have a DuckDB reference query, `NAME_SQL`, next
to the function. It specifies the expected result independently, and the tests compare the two.
"""
