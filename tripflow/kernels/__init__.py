"""Small Python functions that run on executors, always on bounded-size input.

They import nothing else from the library and are pickled by value with each task, so executors need NumPy,
pandas and Arrow but do not need this package installed.
"""

from pyspark import cloudpickle

from tripflow.kernels import (
    augmenting_paths,
    districts,
    frequent_items,
    greedy_pairs,
    kmeans,
    successions,
    unicode_text,
)

for _module in (
    augmenting_paths,
    districts,
    frequent_items,
    greedy_pairs,
    kmeans,
    successions,
    unicode_text,
):
    cloudpickle.register_pickle_by_value(_module)
