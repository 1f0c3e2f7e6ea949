from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.numbers import round_half_up
from kestrel.operators import readings as ops
from kestrel.operators import text as tx
from kestrel.sources.readings import RAW_READINGS_SCHEMA, type_readings
from tests.helpers import assert_same_rows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

# Separators plus look-alikes that must stay inside tokens (vertical tab, no-break space).
ALPHABET = st.sampled_from(list("aAb,.-é") + [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "ж"])


@SETTINGS
@given(lines=st.lists(st.text(ALPHABET, max_size=30), max_size=12))
def test_word_count_equals_python_split(spark, lines):
    expected = Counter(w for line in lines for w in re.findall(r"[^ \t\n\r\f]+", line))
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert_same_rows(tx.word_count(df).collect(), list(expected.items()))
    stats = tx.corpus_stats(df).collect()[0]
    blank = sum(1 for x in lines if not re.findall(r"[^ \t\n\r\f]+", x))
    assert tuple(stats) == (len(lines), blank, sum(expected.values()), len(expected))


RAW_WITH_FILE = T.StructType(RAW_READINGS_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]),
                               st.sampled_from(["TMIN", "TMAX", "PRCP"]),
                               st.integers(-500, 500),
                               st.sampled_from(["1880.csv", "1881.csv", "1882.csv", "1883.csv"])),
                     min_size=1, max_size=40),
       grouping=st.dictionaries(st.sampled_from(["1880.csv", "1881.csv", "1882.csv", "1883.csv"]),
                                st.integers(0, 2)))
def test_merged_partials_equal_direct_means(spark, rows, grouping):
    raw = spark.createDataFrame(
        [(s, "18800101", e, str(v), "", "", "", "", f) for s, e, v, f in rows], RAW_WITH_FILE)
    typed = type_readings(raw)
    groups = [typed.where(F.col("source_file").isin([f for f, g in grouping.items() if g == k]))
              for k in range(3)]
    rest = typed.where(~F.col("source_file").isin(list(grouping)))
    merged = ops.merge_means(*[ops.partial_means(g) for g in groups + [rest]]).collect()
    direct: dict[tuple[str, str], list[int]] = {}
    for s, e, v, _ in rows:
        if e in ("TMIN", "TMAX"):
            direct.setdefault((s, e), []).append(v)
    expected = [(s, e, sum(v) / len(v), len(v)) for (s, e), v in direct.items()]
    assert_same_rows(merged, expected)


@SETTINGS
@given(values=st.lists(st.integers(-100000, 100000), min_size=1, max_size=20))
def test_round_half_up_matches_double_formula(spark, values):
    xs = [v / 1000 for v in values]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        # floor(100x + 0.5) / 100 in doubles, the rounding the reports use
        assert g == float((x * 100 + 0.5) // 1) / 100


@SETTINGS
@given(names=st.lists(st.text(st.sampled_from(list("aZé_(),'Ωж0")), min_size=1, max_size=6),
                      min_size=1, max_size=60),
       parts=st.integers(1, 9))
def test_dense_ids_follow_binary_name_order(spark, names, parts):
    from kestrel.operators.graph import assign_ids
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.id for r in assign_ids(df, num_partitions=parts).collect()}
    expected = sorted(set(names), key=lambda n: n.encode("utf-8"))
    assert got == {n: i for i, n in enumerate(expected)}
