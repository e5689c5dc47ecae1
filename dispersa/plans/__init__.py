"""End-to-end jobs over a folder of tables: each function takes
``(spark, folder)`` and returns the job's result DataFrame."""
