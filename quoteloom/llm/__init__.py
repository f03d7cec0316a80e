"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- it returns one row per input row, including duplicates, so empty input gives empty output;
- null text is treated as an empty string, and text is never truncated;
- ``doc_id`` may be null or duplicated;
- other columns pass through, except that an output column overwrites an input column of the same name.
"""
