"""Named entry points for running each report and job on a folder of tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. It reads the required
tables and calls the operator or job with default settings; jobs write their output to scratch
space. To customize the settings or keep the output, call the operator or job directly.

The ``sql`` folder contains independent DuckDB SQL reference implementations of most queries.
"""
