"""Training data preparation for language models: extract, filter, deduplicate, format, tokenize.

Nothing else in the library depends on this subpackage. Unless documented otherwise, a *documents*
DataFrame has an integer ``doc_id`` column and a ``text`` column, null text is treated as empty,
additional columns may have any name, and empty input produces empty output.
"""

from tripleloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)
