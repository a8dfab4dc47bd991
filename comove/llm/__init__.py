"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenization and storage.

Document operators read the columns ``doc_id`` (an integer) and ``text``; quality rules and packing also read
``lang`` and ``source``. Page operators read ``page_id``, ``url`` and ``html``. Other columns are ignored or passed
through unchanged, regardless of their names. Null text is treated as empty, every text is processed in full, and
empty input produces an empty result.
"""
