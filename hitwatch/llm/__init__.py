"""Operators that turn a table of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Both are nullable, and duplicate rows
are allowed. Other columns pass through unchanged unless an operator overwrites them with an output
column of the same name. Empty input produces an empty result with the same output schema.
"""

from hitwatch.session import pickle_module_by_value

pickle_module_by_value(__name__)
