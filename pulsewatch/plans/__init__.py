"""Named jobs: each reads the tables of a data folder and runs one operator.

Every function takes ``(spark, data_dir)`` plus keyword parameters with the
defaults of a standard monitoring deployment, and returns a DataFrame
without collecting it.
"""
