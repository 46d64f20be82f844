"""Operators that turn a web crawl into training text: extraction, archives, filtering, deduplication and mixing.

Nothing else in the library imports this package.
"""

from paceline.session import register_pickle_by_value

register_pickle_by_value(__name__)
