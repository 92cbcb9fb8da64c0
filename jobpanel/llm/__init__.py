"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame with ``doc_id``, ``text`` and any other columns, and returns every input row with
the operator's output columns added. An output column overwrites an input column of the same name; all other columns
pass through unchanged, regardless of name. Empty input produces an empty result with the same output schema. The few
operators that deviate from this contract document it.

See ``README.md`` in this directory for the operators. ``queries`` applies each one to a directory of tables.
"""
