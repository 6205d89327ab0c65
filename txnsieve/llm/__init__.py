"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

from txnsieve.session import pickle_module_by_value

pickle_module_by_value(__name__)
