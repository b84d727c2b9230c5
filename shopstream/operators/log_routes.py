"""Split corrected app-log records into error, start, display, action and page rows.

Rules: a record with ``err`` gives an error row holding the whole record, and
``err`` is then removed.  A record with ``start`` gives one start row; any other
gives one display row per ``displays`` element (``{common, page, display, ts}``),
one action row per ``actions`` element (``{common, page, action, ts}``) and a page
row (the record without the two arrays).  Fields of the record that have no
rule here stay in its error, start and page rows.  All rows of a record are produced in
one pass with array expressions and ``inline``; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_DIRTY = "dirty"
ROUTE_ERR = "err"
ROUTE_START = "start"
ROUTE_DISPLAY = "display"
ROUTE_ACTION = "action"
ROUTE_PAGE = "page"
ROUTES = (ROUTE_DIRTY, ROUTE_ERR, ROUTE_START, ROUTE_DISPLAY, ROUTE_ACTION, ROUTE_PAGE)


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def corrected_common(common: Column, reset_new: Column) -> Column:
    """The ``common`` object with ``is_new`` set to "0" where ``reset_new`` holds."""
    zero = F.parse_json(F.lit('"0"'))
    return F.when(reset_new, F.transform_values(
        common, lambda k, v: F.when(k == "is_new", zero).otherwise(v))).otherwise(common)


def _record(fields: Column, other: Column) -> Column:
    """JSON text of a record's known ``fields`` followed by its ``other`` ones."""
    text = F.to_json(fields)
    joined = F.concat(F.substring(text, F.lit(1), F.length(text) - 1), F.lit(","),
                      F.substring(F.to_json(other), 2, 2**31 - 1))
    return F.when(F.size(other) > 0, joined).otherwise(text)


def route_sizes(rec: Column, dirty: Column) -> Column:
    """``(route, rows)`` for every route: how many rows ``route_records`` gives for a record."""
    def one(test: Column) -> Column:
        return F.when(test, 1).otherwise(0)

    page = ~dirty & ~_present(rec["start"])
    sizes = {
        ROUTE_DIRTY: one(dirty),
        ROUTE_ERR: one(~dirty & _present(rec["err"])),
        ROUTE_START: one(~dirty & _present(rec["start"])),
        ROUTE_DISPLAY: F.when(page & rec["displays"].isNotNull(), F.size(rec["displays"])).otherwise(0),
        ROUTE_ACTION: F.when(page & rec["actions"].isNotNull(), F.size(rec["actions"])).otherwise(0),
        ROUTE_PAGE: one(page),
    }
    return F.array(*[F.struct(F.lit(route).alias("route"), size.alias("rows")) for route, size in sizes.items()])


def _row(route: str, value: Column) -> Column:
    return F.struct(F.lit(route).alias("route"), value.alias("value"))


def route_records(df: DataFrame, rec: str = "rec", common: str = "common_out",
                  dirty: Column | None = None, raw: str | None = None) -> DataFrame:
    """Explode each record into ``(route, value)`` rows; other columns are kept.

    Rows where ``dirty`` holds give one ``dirty`` row carrying the text in ``raw``.
    """
    r = F.col(rec)
    c = F.col(common)

    def record(*names: str) -> Column:
        return _record(F.struct(c.alias("common"), *[r[name].alias(name) for name in names]), r["other"])

    whole = record("start", "page", "displays", "actions", "err", "ts")
    no_err = record("start", "page", "displays", "actions", "ts")
    page_only = record("page", "ts")
    empty = F.array().cast("array<struct<route:string,value:string>>")
    err_rows = F.when(_present(r["err"]), F.array(_row(ROUTE_ERR, whole))).otherwise(empty)
    displays = F.transform(F.coalesce(r["displays"], F.array().cast("array<variant>")), lambda x: _row(
        ROUTE_DISPLAY, F.to_json(F.struct(c.alias("common"), r["page"].alias("page"),
                                          x.alias("display"), r["ts"].alias("ts")))))
    actions = F.transform(F.coalesce(r["actions"], F.array().cast("array<variant>")), lambda x: _row(
        ROUTE_ACTION, F.to_json(F.struct(c.alias("common"), r["page"].alias("page"),
                                         x.alias("action"), r["ts"].alias("ts")))))
    rest = F.when(_present(r["start"]), F.array(_row(ROUTE_START, no_err))).otherwise(
        F.concat(displays, actions, F.array(_row(ROUTE_PAGE, page_only))))
    routes = F.concat(err_rows, rest)
    if dirty is not None:
        routes = F.when(dirty, F.array(_row(ROUTE_DIRTY, F.col(raw)))).otherwise(routes)
    return df.withColumn("_routes", routes).select("*", F.inline("_routes")).drop("_routes")
