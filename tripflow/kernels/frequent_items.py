"""Find the frequent items of a stream using a fixed number of counters (Misra and Gries, 1982)."""

from collections.abc import Iterator

import pandas as pd


def summary(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Yield a Misra-Gries summary of up to `counters` values of `item`, each with an estimated `count`.

    For n rows, counts are underestimated by less than n / `counters`. The same bound applies to the true count of
    any omitted item. Summaries of several streams can be merged by summing their counts.
    """
    counts = pd.Series(index=pd.Index([], "int64"), dtype="int64")
    for batch in batches:
        counts = (
            pd.concat([counts, batch["item"].value_counts()]).groupby(level=0).sum()
        )
        if len(counts) > counters:
            counts = counts.nlargest(counters + 1)
            counts = counts.iloc[:-1] - counts.iloc[-1]
    yield pd.DataFrame({"item": counts.index, "count": counts.to_numpy()})
