"""Operators that turn a web crawl into training text for language models.

Each operator takes a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, it returns every input row once with its output columns added. Input columns with the
same names are replaced, and all others pass through. Each row is treated as a document, even if its
ID is null or duplicated. Where order matters, null IDs sort last.
"""

from pyspark import cloudpickle

import lightyard

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(lightyard)
