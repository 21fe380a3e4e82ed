"""Text corpus preparation for language model training: archiving, deduplication, filtering, scoring and mixing.

Operators read the `doc_id` and `text` columns of a documents table. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Reports return one row per input row, so empty input produces empty output.
- A document is identified by its nullable `doc_id` and its text. Rows that match on both get the same result.
- Other columns are ignored by reports and passed through by filters, regardless of their names.

Nothing else in the library imports this package.
"""
