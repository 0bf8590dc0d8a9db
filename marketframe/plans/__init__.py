"""Jobs over a folder of tables: each takes ``(spark, tables_dir, **parameters)``.

The defaults of the parameters are the standard report each job answers; a
caller passes others to ask about another ticker, range or zone.  Where a job
has an exact SQL statement of its result, it sits beside the job as a
``*_SQL`` constant, written for DuckDB with the tables as views.
"""
