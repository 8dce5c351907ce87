"""Operators that prepare text for training language models.

Documents are rows with a long ``doc_id`` and a string ``text``. All operators handle edge cases as
follows, with any additional rules described in their own docstrings:

- Null text is treated as an empty string, and empty input produces empty output.
- Text is never truncated. A task's memory usage grows only with its longest text.
- Row-wise operators return every row, regardless of id. Operators that compare rows first apply
  ``rows.deduplicate_by_id``, which drops rows with a null id and keeps one row per id. The
  manifest covers every row as is.
- Extra columns never affect the result. A column with the name of an output column is overwritten.
"""

from cellargrade.frames import register_pickle_by_value

register_pickle_by_value(__name__)
