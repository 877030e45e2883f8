"""Text corpus preparation for language model training: selection, deduplication and output.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
The rest of the library does not depend on this package.
"""
