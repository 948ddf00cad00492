"""Operators that prepare text corpora for training language models.

Operators take document DataFrames with doc_id and text columns. Null text is treated as empty, and
invalid UTF-8 bytes as U+FFFD. Documents are processed in batches of a few megabytes and are never
split, so task memory scales with the longest document. Operators that add columns overwrite
existing columns of the same name; other operators ignore columns they do not need.

To reduce memory use, operators lower `spark.sql.execution.arrow.maxBytesPerBatch` if it is unset.
Nothing else in the library depends on this package.
"""
