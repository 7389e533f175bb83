"""Jobs: each reads the stored tables of a data folder, runs operators and returns a DataFrame.

Every job takes ``(spark, data_dir)`` first; other parameters have defaults.
Jobs that persist a table write it under ``out_dir`` (or the session's run
folder in the shared checkpoint location) and return what they wrote.
"""
