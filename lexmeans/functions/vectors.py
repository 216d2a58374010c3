"""Vector text parsing and Euclidean geometry as column expressions.

A vector line is parsed after one trailing CR is dropped.  An empty line or one of
spaces only is *blank*.  Otherwise the line is split on commas if it has one, else on
runs of spaces; fields that are empty after trimming spaces are dropped (so a trailing
comma reads back).  Every field must be a decimal number with an optional sign,
fraction and exponent and at most one trailing ``d``, ``D``, ``f`` or ``F``, and its
value must be finite.
"""

from __future__ import annotations

from decimal import Decimal
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexmeans.functions.text import strip_trailing_cr

# One numeric field of a vector line.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\z"

VECTOR_STATUS_BLANK = "blank"
VECTOR_STATUS_BAD = "bad_number"
VECTOR_STATUS_WRONG_DIMENSION = "wrong_dimension"
VECTOR_STATUS_OK = "ok"


def vector_fields(value: Column | str) -> Column:
    """The non-empty, space-trimmed fields of a vector line, as strings."""
    line = strip_trailing_cr(value)
    parts = F.when(F.instr(line, ",") > 0, F.split(line, ",", -1)).otherwise(
        F.split(line, " +", -1)
    )
    trimmed = F.transform(parts, lambda f: F.btrim(f, F.lit(" ")))
    return F.filter(trimmed, lambda f: f != "")


def is_blank_line(value: Column | str) -> Column:
    return strip_trailing_cr(value).rlike(r"^ *\z")


def _field_value(f: Column) -> Column:
    """The finite value of one field, or null if the field is not a number."""
    v = F.when(f.rlike(NUMBER_PATTERN), F.regexp_replace(f, r"[dDfF]\z", "").try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(math.inf)), v)


def _status(blank: Column, values: Column) -> Column:
    return (
        F.when(blank, F.lit(VECTOR_STATUS_BLANK))
        .when(F.forall(values, lambda v: v.isNotNull()), F.lit(VECTOR_STATUS_OK))
        .otherwise(F.lit(VECTOR_STATUS_BAD))
    )


def once(*cols: Column) -> Column:
    """Columns produced by a one-row ``inline``: computed once, never copied downstream."""
    return F.inline(F.array(F.struct(*cols)))


def parse_vector_column(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """``keep + (status, features)`` for every row, parsing each line exactly once.

    Each stage ends in a one-row ``inline`` (a Generate node), which the optimizer does
    not inline into later filters and projections; without it the split and the number
    checks would be copied into every expression that uses the result.
    """
    split = df.select(
        *keep,
        once(is_blank_line(value).alias("_blank"), vector_fields(value).alias("_fields")),
    )
    valued = split.select(*keep, once(F.col("_blank"), F.transform("_fields", _field_value).alias("_values")))
    status = _status(F.col("_blank"), F.col("_values"))
    return valued.select(
        *keep,
        once(
            status.alias("status"),
            F.when(status == VECTOR_STATUS_OK, F.col("_values")).alias("features"),
        ),
    )


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared coordinate differences, added in coordinate order."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def distance(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def scored_centroids(features: Column, centroids: Column) -> Column:
    """``array<struct<distance, cluster_id>>`` of a point against an array of centroids."""
    return F.transform(
        centroids,
        lambda c: F.struct(
            distance(features, c["centroid"]).alias("distance"),
            c["cluster_id"].alias("cluster_id"),
        ),
    )


def nearest_centroid(features: Column, centroids: Column) -> Column:
    """``struct<distance, cluster_id>`` of the nearest centroid; ties go to the lowest id."""
    return F.array_min(scored_centroids(features, centroids))


def coordinate_sums(features: Column | str, dims: int) -> list[Column]:
    """Aggregate columns: the sum of each of the first ``dims`` coordinates.

    Each coordinate is a plain ``sum`` over ``get(features, i)``, which keeps the
    aggregation in generated code with a map-side partial step.  Shorter vectors
    contribute nulls, which ``sum`` skips.
    """
    col = F.col(features) if isinstance(features, str) else features
    return [F.sum(F.get(col, i)) for i in range(dims)]


def java_double_text(x: float) -> str:
    """A double as the shortest decimal that reads back to it, in Java's layout.

    Plain with at least one fraction digit when 0.001 <= |x| < 10^7 (``0.5``, ``-12.0``),
    otherwise mantissa ``E`` exponent (``1.0E-4``, ``1.2E7``).
    """
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    d = Decimal(repr(x)).normalize()
    sign, digits, exponent = d.as_tuple()
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        text = format(abs(d), "f")
        return prefix + (text if "." in text else text + ".0")
    lead = exponent + len(digits) - 1
    rest = "".join(str(v) for v in digits[1:]) or "0"
    return f"{prefix}{digits[0]}.{rest}E{lead}"


@F.pandas_udf(T.StringType())
def vector_text(vectors: pd.Series) -> pd.Series:
    """``x,y,...,`` with every coordinate in :func:`java_double_text` form and a comma after each."""
    return vectors.map(lambda v: "".join(java_double_text(float(x)) + "," for x in v))
