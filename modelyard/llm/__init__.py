"""Operators that turn a raw text corpus into training data for language models.

An operator takes a DataFrame with ``doc_id`` and ``text`` columns and returns every input row with
additional columns. All operators handle edge cases consistently:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Documents are keyed by ID and text. Rows with the same key are one document and get the same result.
- Where order matters, rows are sorted by ascending ID with nulls last, and a hash of the text breaks ties.
- Other columns pass through, unless they are overwritten by an output column of the same name.
"""
