"""Batches of texts cut to portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PORTION_CHARS = 1_000_000
BATCH_ROWS = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def for_python(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering the session's rows per Arrow batch to ``BATCH_ROWS``.

    Spark counts rows, not bytes, and its default of 10,000 whole texts would take each
    executor hundreds of megabytes outside the heap. A smaller setting stays.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, BATCH_ROWS)
    return docs


def in_portions(texts: pa.Array, chars: int = PORTION_CHARS) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of ``texts`` of about ``chars`` bytes as Python strings, with their first index.

    Only one run at a time is turned into strings, so a batch of long texts takes little
    more memory than it had.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // chars
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield a, texts[a:b].to_pylist()
