"""Prepare text for language model training: filtering, deduplication, tokenization, scoring and search.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as empty. Each text is processed in full, so task memory scales with the longest text.
- Rows with a null ``doc_id`` cannot be referenced and are ignored.
- Rows are deduplicated by ``doc_id``; if their texts differ, the lexicographically greatest is kept.
- Other columns are ignored regardless of their names, unless an operator requires them.
- Empty input produces an empty result with the usual schema.
"""

from rowtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
