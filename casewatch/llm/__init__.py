"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- each input row produces one output row, including duplicates and rows with a null `doc_id`;
- null text is treated as an empty string, and text is never truncated;
- empty input produces empty output;
- operators that add columns preserve the input columns, replacing any with the same name as an added one.
"""
