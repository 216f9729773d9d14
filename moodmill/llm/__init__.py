"""Corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they handle edge cases as follows:

* Null text is treated as empty. Long text is never truncated.
* Duplicate rows, and rows with a null or duplicate ``doc_id``, each produce an output row.
* Other columns pass through unchanged, unless replaced by an output column of the same name.
* Empty input produces an empty result with the usual output schema.

``jobs`` applies each operator to the tables in a directory. Nothing else in the library depends on
this package.
"""
