"""Prepare text corpora for language model training: filter, deduplicate, score and tokenize.

Each operator takes a DataFrame with an integer `doc_id` column and a `text` column. Unless
documented otherwise:

- it returns one row per input row, including duplicate rows and rows with a null `doc_id`;
- it ignores all other columns, so their names cannot collide with its own;
- an empty input produces an empty output;
- null text is treated as empty, and text is never truncated.
"""
