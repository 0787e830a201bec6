"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator with its own interface; :mod:`halfhour.llm.jobs` applies them to a data folder's
``documents``, ``pages`` and ``benchmark`` tables. Nothing outside this package imports it.
"""
