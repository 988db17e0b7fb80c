"""Jobs over the change-data tables of one deployment.

Each job is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns its result as a DataFrame. Jobs that
write tables or run streams do so under the session's shared checkpoint
folder and return what they wrote, read back.
"""
