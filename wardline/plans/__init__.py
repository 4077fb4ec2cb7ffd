"""Job entry points: functions that take `(spark, data_dir)` and compute one result from the input tables.

Jobs that write output accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Jobs that can start from a saved patient table accept its path as `patient_table`.
"""
