"""Jobs bound to the service's tables.

Each job is a function ``job(spark, base)`` where ``base`` is the folder
holding the input tables; it returns a lazy DataFrame. Where a job's result
can be stated in SQL, the module keeps that SQL beside the job as a constant
named for what it computes; tests run it in DuckDB and compare.
"""
