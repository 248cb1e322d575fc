"""Operators that prepare a text corpus for training language models.

All operators drop rows with a null id and deduplicate the rest by id (see ``tables.deduplicate_by_id``).
They read only the columns they reference explicitly, so other columns may have any name.
"""

from staycast.session import register_pickle_by_value

register_pickle_by_value(__name__)
