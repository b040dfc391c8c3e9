"""End-to-end jobs.  Each public function takes ``(spark, data_dir, **params)``.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``: the span
layers ``section_spans``, ``entity_spans`` and ``sentence_spans``, the text table
``doc_texts``, and the ingestion inputs ``key_lines``, ``bioc_fetches`` and
``caret_files``.  Jobs return lazy DataFrames unless they must write, in which
case they write and return the written rows read back.
"""
