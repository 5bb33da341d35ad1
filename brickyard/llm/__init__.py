"""Operators for preparing text, web pages and embeddings as training data.

Each module holds one operator; ``jobs`` has the ``(data_dir)`` entry points.  Every
operator takes and returns DataFrames, reads whole texts and keeps its result independent of
how the rows are spread over partitions unless its docstring says otherwise.
"""
