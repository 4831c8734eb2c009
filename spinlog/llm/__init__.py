"""Operators that turn a table of raw texts into training data for language models.

Every operator takes a DataFrame with a string column ``text`` and, if it returns per-document results, an integer
``doc_id``. Unless its docstring says otherwise:

- Each input row is one document. Ids may be null or duplicated, and duplicate rows each get their own result.
- Null texts are treated as empty, texts are never truncated, and empty input produces empty output.
- Other columns are passed through. An input column with the same name as an output column is overwritten.

Spark handles partitioning, shuffles and aggregation; ``kernels`` contains the vectorized code that tasks run on each
size-bounded batch.
"""
