"""Operators that turn raw text and web pages into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``; a crawl has ``page_id``, ``url``
and ``html``. Ids may be duplicated or null. Each operator documents how it handles nulls, empty
texts, ties, duplicate rows and extra columns. Empty input produces an empty result.
Character-level operations treat invalid UTF-8 bytes as U+FFFD.

Nothing else in the library imports this subpackage.
"""

from pyspark import cloudpickle

import innpick

# Serialize executor code with each task, so innpick only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(innpick)
