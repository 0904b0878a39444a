"""Text corpus preparation for language-model training: filter, deduplicate, scrub, mix and pack.

Document operators read the columns ``doc_id`` and ``text``; embedding operators read ``vec_id``
and ``embedding``. Extra columns never cause conflicts, whatever their names: they are passed
through, dropped, or overwritten by an output column of the same name. Empty input produces empty
output.
"""
