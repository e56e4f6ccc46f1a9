"""Jobs over the basketball and site-activity tables.

Every public job function takes ``(spark, data_dir)`` -- ``data_dir`` being
the folder that holds ``<table>.parquet`` for each raw table -- and returns a
DataFrame.  Jobs that store a model write it under the session's shared
folder (see :mod:`dimforge.workspace`) unless a path is given, and return
what they stored.
"""
