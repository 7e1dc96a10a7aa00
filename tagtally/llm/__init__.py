"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Every row of ``documents`` is a document, even if its ``doc_id`` is null or duplicated.
- A null ``text`` is treated as an empty string.
- Columns that an operator does not reference do not affect its result. Columns that an operator
  adds overwrite any input columns with the same names.
- Intermediate tables are written under ``spark.checkpoint.dir``, and results are read lazily
  from there until ``tagtally.storage.remove_scratch`` is called.
"""
