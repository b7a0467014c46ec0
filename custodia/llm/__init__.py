"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames.  ``queries`` applies the operators to
the corpus tables of a folder.  Work files go to the shared folder that the cluster names
in ``spark.checkpoint.dir``.
"""
