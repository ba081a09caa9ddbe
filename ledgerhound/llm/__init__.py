"""Text corpus preprocessing for language model training.

Filtering (`quality_classifier`, `quality_rules`, `pseudo_likelihood`), deduplication (`line_dedup`,
`near_dedup`, `substring_dedup`), selection (`mixing`, `pivot_search`) and encoding (`piece_encoding`,
`chat_format`). `queries` applies each of them to a directory of corpus tables. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
