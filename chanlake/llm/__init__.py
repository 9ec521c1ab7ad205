"""Operators that prepare text corpora for training language models.

``chanlake.llm.jobs`` holds the ``(spark, folder)`` entry points; each other
module is one operator over DataFrames.  Nothing else in the library imports
this package.
"""
