"""Keyed state over ordered records: user folds and state machines.

Built-in aggregates and prefix scans cover decomposable state. For a step
function that is not associative, ``ordered_fold`` hash-partitions by key,
sorts each partition by ``(key, order)`` and streams the sorted rows through
the step in Arrow batches, carrying only the current key's state: memory per
task stays bounded however large a key is, and no group is materialised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def ordered_fold(df: DataFrame, keys: list[str], order: list[str], columns: list[str],
                 init: Callable[[], Any], step: Callable[[Any, dict], Any],
                 finish: Callable[[Any], dict], out_schema: T.StructType) -> DataFrame:
    """Fold each key's rows in ``order`` with ``step``; one output row per key.

    ``init()`` gives a key's first state, ``step(state, row)`` the next state
    for one row (a dict of ``columns``), ``finish(state)`` the output fields
    beyond the keys. The step sees every row once, in order, whatever the
    input partitioning.
    """
    sorted_rows = df.select(*keys, *order, *[c for c in columns if c not in keys + order]) \
        .repartition(*keys).sortWithinPartitions(*keys, *order)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, out = None, None, []
        for pdf in batches:
            key_vals = list(zip(*[pdf[k] for k in keys])) if keys else [()] * len(pdf)
            records = pdf[columns].to_dict("records")
            for kv, rec in zip(key_vals, records):
                kv = tuple(None if (isinstance(x, float) and x != x) else x for x in kv)
                if kv != current:
                    if current is not None:
                        out.append({**dict(zip(keys, current)), **finish(state)})
                    current, state = kv, init()
                rec = {k: (None if (isinstance(v, float) and v != v) else v) for k, v in rec.items()}
                state = step(state, rec)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=names)
                out = []
        if current is not None:
            out.append({**dict(zip(keys, current)), **finish(state)})
        if out:
            yield pd.DataFrame(out, columns=names)

    return sorted_rows.mapInPandas(run, out_schema)
