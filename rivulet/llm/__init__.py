"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface, and one function of
``(spark, base_dir)`` that applies it to the tables of a corpus folder
(``documents``, ``labels``, ``benchmark``, ``pages``; one Parquet table each).
"""
