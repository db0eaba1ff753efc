"""Text preprocessing for language-model training: extraction, filtering, deduplication, scoring and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
Unless documented otherwise, null texts are treated as empty, null ids are passed through, texts are never
truncated, each input row (including duplicates) produces one output row, and empty input produces empty
output. Nothing else in the library depends on this package.
"""
