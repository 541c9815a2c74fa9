"""Corpus preparation for language model training. The rest of the library does not depend on this package.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Throughout the package, null text is treated
as empty, words are delimited by ASCII whitespace, and texts are processed in full regardless of length.
"""

from bagwarden.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
