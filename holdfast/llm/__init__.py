"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``; some also use
``lang`` and ``source``. A *word* is a run of characters other than ASCII whitespace, and lines
end at ``\\n``. An operator that returns its input rows preserves all their columns, regardless of
name, except that a result column replaces an input column of the same name.
"""
