"""Preparation of text corpora for language-model training.

Each module holds one operator. Over a `documents`-like table: quality rules,
near duplicates, repeated passages, benchmark decontamination, personal data,
secrets, toxicity, main text of web pages, token lengths and piece encoding.
Over embeddings: whitening and exact search. Over chat turns: repair.
`queries` applies them to the tables of a folder.

Functions of this package that run inside tasks travel with the job, so
executors need no install of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
