from __future__ import annotations

import math

import pytest
from kestrel.session import new_run_dir


def _line(event_id: str, target: str, changes: dict[int, str] | None = None) -> str:
    fields = [str(i) for i in range(970)]
    fields[0], fields[26] = event_id, target
    for i, v in (changes or {}).items():
        fields[i] = v
    return ",".join(fields)


# Made-up checklist lines: every other field holds its own index.
HEADER = "SAMPLING_EVENT_ID,LOC_ID,LAT"
FIXTURE = [
    HEADER,
    _line("S1", "3"),
    _line("S2", "0", {3: "?", 967: "X"}),
    HEADER,
    _line("S3", "1", {961: "text"}),
    _line("S4", "X"),
    _line("S005", "?"),
]


def test_libsvm_line_with_a_text_slot_is_kept(spark):
    from kestrel.session import new_run_dir
    from kestrel.sources.libsvm import read_libsvm, write_libsvm_lines
    path = new_run_dir(spark, "libsvm-text-slot")
    write_libsvm_lines(spark.createDataFrame([("1 1:2.5 2:L41 3:12:30 12:7",), ("0",)], "line string"), path)
    got = sorted((r.label, r.features) for r in read_libsvm(spark, path, 12).collect())
    assert got == [(0.0, [0.0] * 12), (1.0, [2.5] + [0.0] * 10 + [7.0])]
