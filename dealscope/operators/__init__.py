"""Table-level operators: DataFrame in, DataFrame out.

Each module also holds the runnable jobs of its area, functions of
``(spark, data_dir)`` that read the stored tables and apply the operators,
and, where plain SQL can state a job's answer, that SQL for DuckDB as a
reference for the tests.
"""
