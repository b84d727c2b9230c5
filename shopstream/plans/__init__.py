"""Query plans: one function per job, taking (spark, data_dir) or DataFrames."""
