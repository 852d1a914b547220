"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless an operator says otherwise:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Other columns pass through unchanged, but are overwritten by output columns of the same name.
- Empty input produces an empty result with the usual schema.
- Results do not depend on input partitioning or row order.
"""
