"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator with its own parameters; ``queries`` applies them to the
stored tables ``documents``, ``pages``, ``benchmark`` and ``labels``. Nothing outside this
subpackage imports it.
"""
