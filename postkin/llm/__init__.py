"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

A corpus is a DataFrame with `doc_id` and `text` columns, plus `source` where needed. The following rules apply
to all operators, and each operator documents any additional ones:

- Null text is treated as an empty string. Texts are never truncated on read.
- Rows are keyed by (`doc_id`, `text`), so a null or reused `doc_id` never conflates different texts.
  Rows with the same key are duplicates of one another, and each is counted.
- Other columns are ignored regardless of name, and corpus filters pass them through unchanged.
- An empty corpus produces an empty result with the usual schema.
- Results are deterministic and independent of partitioning.

Nothing else in postkin imports this package.
"""
