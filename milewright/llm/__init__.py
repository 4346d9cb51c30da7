"""Prepare text corpora for training language models: archive, extract, filter, deduplicate, score and mix.

Operators take a DataFrame of documents (``doc_id``, ``text`` and, where stated, ``lang`` or ``source``) or of pages
(``page_id``, ``url``, ``html``). They all follow these conventions, and their docstrings cover any other edge cases:

- A null text or page is treated as empty, and texts are never truncated, regardless of length.
- An empty input table yields an empty result with the usual schema.
- Extra input columns are never read, so they may have any name. Filters pass them through unchanged.
- Ids may be null or duplicated. Rows with the same id and text are treated as duplicates of a single document.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
