"""Corpus preparation for language model training: filtering, deduplication, mixing, packing and archiving.

All document operators follow these conventions:

* ``doc_id`` identifies a document. Rows with a null ``doc_id`` are ignored, and rows with the same ``doc_id``
  are assumed to be exact duplicates.
* A null ``text`` is treated as an empty string. Texts are never truncated, regardless of length.
* Operators read only the columns they specify, so other columns may have any name.
* Empty input produces an empty result with the usual schema.
"""
