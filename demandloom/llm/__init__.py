"""Text corpus preprocessing for language model training.

Operators take a DataFrame and input column names. Unless documented otherwise, they return one row
per input row, so duplicates are preserved and empty input produces empty output.
``keep`` lists the input columns to pass through (all by default); omit the text column to avoid
storing it. An output column overwrites a passthrough column of the same name.

Nothing else in the library imports this package.
"""
