"""Building blocks of the jobs. Each takes DataFrames and column names and
returns DataFrames; none collects data rows to the driver."""
