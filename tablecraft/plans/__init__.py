"""Jobs: one function per job taking (spark, data_dir) and returning a DataFrame, with
reference SQL for results that plain SQL can state."""
