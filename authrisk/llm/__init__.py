"""Text corpus preprocessing for language model training.

The operators take a table of documents with an integer `doc_id` and a `text` column. They share these conventions:

* Null text is treated as empty. Character-level operations treat invalid UTF-8 bytes as U+FFFD.
* A document is identified by (`doc_id`, `text`). Duplicate rows are the same document and all get the same result. Rows
  with the same id but different texts are distinct documents. A null id is valid and sorts first.
* Other columns never affect results, whatever their names. Operators that filter or rewrite documents preserve them.
* Empty input produces an empty result with the usual schema.
* Texts are always processed whole. Memory per task is a fixed overhead plus an amount proportional to its longest text.

Intermediate tables are written to the shared `spark.checkpoint.dir`, so losing an executor reruns only its active tasks.
"""
