"""Column expressions that parse one raw line of the labelled page file.

A line is tab-separated.  Every double quote is deleted from every field
(quotes wrap fields and doubled quotes escape inner ones; neither carries
meaning for the features).  A well-formed line has 27 fields: url, url id,
boilerplate, category, 22 numeric page measures and a 0/1 label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_FIELDS = 27
N_MEASURES = 22
CATEGORY_FIELD = 3
FIRST_MEASURE_FIELD = 4
LABEL_FIELD = 26

# A measure is '?' (missing, read as 0.0) or a plain decimal number.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def page_fields(line: str | Column = "line") -> Column:
    """Split on tabs (keeping empty trailing fields) and delete every '"'."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.translate(c, '"', ""), "\t", -1)


def raw_measures(fields: Column) -> Column:
    return F.slice(fields, FIRST_MEASURE_FIELD + 1, N_MEASURES)


def rejection_reason(fields: Column, labelled: bool = True) -> Column:
    """Null for an acceptable line, else the first reason it fails.

    The label of a page that isn't ``labelled`` yet may hold anything.
    """
    label = F.element_at(fields, LABEL_FIELD + 1)
    measures_ok = F.forall(raw_measures(fields), lambda x: (x == "?") | x.rlike(DECIMAL))
    return (
        F.when(F.size(fields) != N_FIELDS, F.lit("wrong field count"))
        .when(F.lit(labelled) & ~label.isin("0", "1"), F.lit("label not 0 or 1"))
        .when(~measures_ok, F.lit("measure not a number"))
    )


def measures(fields: Column) -> Column:
    """The 22 measures as doubles, '?' read as 0.0 (valid lines only)."""
    return F.transform(
        raw_measures(fields),
        lambda x: F.when(x == "?", F.lit(0.0)).otherwise(x.try_cast("double")),
    )


def category(fields: Column) -> Column:
    return F.element_at(fields, CATEGORY_FIELD + 1)


def label(fields: Column) -> Column:
    return F.element_at(fields, LABEL_FIELD + 1).try_cast("double")


def url(fields: Column) -> Column:
    return F.element_at(fields, 1)
