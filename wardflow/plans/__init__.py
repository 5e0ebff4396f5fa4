"""One function per job: `job(spark, data_dir[, out_dir])` returning a DataFrame.

`plans/sql/` holds reference SQL for the jobs whose result can be stated in
SQL; the tests run it with DuckDB on the same tables and compare.
"""
