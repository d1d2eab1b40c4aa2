"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, IDs are integers, null text is treated as an empty string, words are
delimited by ASCII whitespace, and output columns overwrite input columns of the same name. Text is
never truncated, and an empty input DataFrame produces an empty result.
"""

from tillhouse.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)
