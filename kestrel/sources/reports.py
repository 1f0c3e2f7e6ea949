"""Text report layouts and the sink that writes them.

Layouts (one line per row):

  key_value   'key TAB value'                      e.g. 'word TAB 12', 'name TAB rank'
  means       'station TAB tmin, tmax'              missing means print as 0.0
  series      'station TAB [(year, tmin, tmax),...]'
  value_key   'value TAB key'                       e.g. 'rank TAB name'
  tuple       '(key,value)'

Numbers print as Spark's shortest round-trip double text ('214.0',
'5.619519369281814E-4'); the means layouts use plain notation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import format_number
from kestrel.sources.text import write_lines

LAYOUTS = ("key_value", "means", "series", "value_key", "tuple")


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def report_lines(df: DataFrame, layout: str, key: str | None = None, value: str | None = None) -> DataFrame:
    """(line) for each row of ``df`` in the given layout.

    ``key_value``, ``value_key`` and ``tuple`` use the ``key`` and ``value``
    columns (default: the first two columns); ``means`` expects (station,
    mean_tmin, mean_tmax) and ``series`` (station, series).
    """
    if layout == "means":
        line = F.concat(F.col("station"), F.lit("\t"), format_number("mean_tmin"), F.lit(", "),
                        format_number("mean_tmax"))
    elif layout == "series":
        def element(s: Column) -> Column:
            return F.concat(F.lit("("), s["year"].cast("string"), F.lit(", "),
                            format_number(s["mean_tmin"]), F.lit(", "),
                            format_number(s["mean_tmax"]), F.lit(")"))

        body = F.array_join(F.transform(F.array_sort("series"), element), ",")
        line = F.concat(F.col("station"), F.lit("\t["), body, F.lit("]"))
    elif layout in ("key_value", "value_key", "tuple"):
        key = key or df.columns[0]
        value = value or df.columns[1]
        if layout == "key_value":
            line = F.concat_ws("\t", _text(key), _text(value))
        elif layout == "value_key":
            line = F.concat_ws("\t", _text(value), _text(key))
        else:
            line = F.concat(F.lit("("), _text(key), F.lit(","), _text(value), F.lit(")"))
    else:
        raise ValueError(f"unknown layout {layout!r}: use one of {LAYOUTS}")
    return df.select(line.alias("line"))


def write_report(df: DataFrame, path: str, layout: str, key: str | None = None,
                 value: str | None = None, order_by: list[Column] | None = None) -> None:
    """Write ``df`` as text part files in ``layout``, replacing earlier output.

    With ``order_by`` the lines are written in that order, across part files
    in sequence (a range-partitioned sort, not a single task).
    """
    rows = df.orderBy(*order_by) if order_by else df
    write_lines(report_lines(rows, layout, key, value), path)
