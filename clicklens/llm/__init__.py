"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns listed in its docstring, usually ``doc_id`` and ``text``. Null text is treated as
empty, every input row produces one output row even if its id is null or duplicated, and empty input produces empty
output. :mod:`clicklens.llm.jobs` applies each operator to the stored tables.
"""
