"""Prepare text corpora for language-model training: filter, deduplicate, mix, tokenise and shard.

Operators take a DataFrame with ``doc_id`` and ``text`` (some also need ``source``) and treat null text as empty.
Operators that add columns preserve the existing ones, but overwrite any column with the same name.
"""

import sys

from pyspark import cloudpickle

from tillbook.sources import file_tasks

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(file_tasks)
