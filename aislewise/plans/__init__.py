"""Jobs: functions ``(spark, data_dir) -> DataFrame`` over a folder of tables.

Each job wires operators from ``aislewise.operators`` into one report or
table.  SQL stating the expected result of a job, where SQL can express it, lives
in ``aislewise/plans/sql/<job>.sql`` and is used by the tests.
"""
