"""Column-wise counts over the hundreds of taxon fields of checklist lines, run inside ``mapInArrow``.

Each task adds its lines up in one vector per count, so no row is made per line and field. This
module is self-contained (numpy and pyarrow only) so it can be shipped to executors by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FIRST_TAXON, LAST_TAXON = 17, 954
#: 'X' (present, uncounted) or a whole number of at least 1.
REPORTED = "^(X|[0-9]*[1-9][0-9]*)$"
#: Lines that are split at a time.
_LINES = 1_000
OUTPUT_SCHEMA = "field int, n_lists long, n_both long"


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, label) batches to one row per taxon field: lines that report it, and those with label 1.

    The row with field -1 counts all lines.
    """
    width = LAST_TAXON - FIRST_TAXON + 1
    counts = np.zeros((2, width + 1), np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, _LINES):
            part = batch.slice(at, _LINES)
            fields = pc.split_pattern(part.column("line"), ",")
            places = fields.offsets.to_numpy()[:-1, None] - fields.offsets[0].as_py() + np.arange(FIRST_TAXON, LAST_TAXON + 1)
            reported = pc.match_substring_regex(fields.flatten().take(pa.array(places.ravel())), REPORTED)
            reported = np.column_stack([np.ones(part.num_rows, bool), reported.to_numpy(zero_copy_only=False).reshape(-1, width)])
            present = part.column("label").to_numpy() == 1
            counts += [reported.sum(axis=0), reported[present].sum(axis=0)]
    numbers = np.append(-1, np.arange(FIRST_TAXON, LAST_TAXON + 1)).astype(np.int32)
    yield pa.record_batch([pa.array(numbers), *map(pa.array, counts)], names=["field", "n_lists", "n_both"])
