"""Ready-made jobs and reports with the standard settings.

Each takes a session and a data folder that holds the landed tables as ``<table>.parquet``, and returns a DataFrame.
What a job writes goes to a new folder, named after the job, in the cluster's shared folder. To choose locations or
settings, call `sunfleet.plans` and `sunfleet.streaming` directly.

The ``*_sql`` modules state the same results in plain DuckDB SQL, and the tests hold the two against each other.
"""
