"""Built-in jobs that run on a folder of input tables.

Every public job function takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write data also
take ``output``, the destination folder, which defaults to temporary storage that lasts as long as the application.
``sql/`` contains equivalent single-node SQL queries, which the tests use as reference implementations.
"""
