"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Document operators read the ``doc_id`` and ``text``
columns and ignore all others, regardless of name. Operators that filter or rewrite documents pass the other
columns through unchanged.
"""
