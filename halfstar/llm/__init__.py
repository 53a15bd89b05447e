"""Operators that prepare a text corpus for training language models.

Two operators take embeddings, as noted in their docstrings. All others take a DataFrame with an
integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

* Texts are processed in full, without truncation. A null text is treated as an empty string.
* Ids may be duplicated or null. Every input row, including duplicates, produces one output row.
* Other columns pass through unchanged, unless overwritten by an output column of the same name.
* Empty input produces an empty result with the usual output schema.
"""
