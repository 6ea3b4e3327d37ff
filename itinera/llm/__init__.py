"""Operators that turn a raw text corpus into training data for a language model.

Every operator takes a DataFrame with a bigint `doc_id` and a string `text`. Unless its docstring says otherwise:

- it returns one row per input row, so duplicate rows get identical results and empty input produces empty output;
- null text is treated as an empty string, and long text is never truncated;
- other columns, null or not, pass through unchanged, unless an output column of the same name overwrites them.
"""
