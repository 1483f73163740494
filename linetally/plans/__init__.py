"""Queries over the input tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables: the line tables ``corpus_lines``,
``access_log_lines``, ``purchase_lines`` and ``friend_lines``, the folder
listing ``input_files`` and, for the document queries, ``documents``.
"""
