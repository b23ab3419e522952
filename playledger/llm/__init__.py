"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where an operator needs them.
Unless its docstring says otherwise, every operator

- treats null text as an empty string and never truncates long text;
- returns one row per input row, including duplicate rows and rows with null or duplicate IDs;
- reads only its documented columns, so additional columns can have any name;
- returns an empty result for empty input.
"""
