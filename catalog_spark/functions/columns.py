"""Column helpers: white space, JSON scalars, prices and URL pieces.

Each helper returns a Column built from Spark SQL functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WS = r"^\s+|\s+$"
_INT_TEXT = r"^-?[0-9]+$"
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing blanks, tabs, CR and LF (``trim`` keeps newlines)."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(""))


def json_object_map(c: Column | str) -> Column:
    """The top-level members of a JSON object as raw text, or NULL when it is not one."""
    c = col(c)
    return F.when(c.startswith("{"), F.from_json(c, "map<string,string>"))


def first_present(m: Column, keys: tuple[str, ...]) -> Column:
    """Value of the first key that the map holds, whatever that value is."""
    expr = F.lit(None).cast("string")
    for key in reversed(keys):
        expr = F.when(F.map_contains_key(m, key), m[key]).otherwise(expr)
    return expr


def decode_entry(value: Column | str, keys: tuple[str, ...] = ("url", "category_slug")) -> Column:
    """Decode a work-queue entry that is a bare string or a JSON object.

    The text is stripped of edge white space. A JSON object gives its first member among
    ``keys``; other text is the value itself. Empty results are NULL.
    """
    v = strip_ws(value)
    m = json_object_map(v)
    return F.when(m.isNotNull(), first_present(m, keys)).otherwise(empty_to_null(v))


def json_int(c: Column | str) -> Column:
    """A JSON integer, or text holding one, as bigint; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint"))


def json_truncated(c: Column | str) -> Column:
    """A JSON number, or numeric text, truncated toward zero to bigint."""
    c = col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint")).when(
        c.rlike(_NUMBER_TEXT), c.try_cast("decimal(38,10)").try_cast("bigint")
    )


def json_double(c: Column | str) -> Column:
    """A JSON number, or numeric text, as double; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(_NUMBER_TEXT), c.try_cast("double"))


def stat_value(m: Column, key: str, cast) -> Column:
    """Statistic lookup: 0 when the key is absent, NULL when its value is null."""
    return F.when(F.map_contains_key(m, key), cast(m[key])).when(m.isNotNull(), F.lit(0).cast("bigint"))


def price_text(c: Column | str) -> Column:
    """Rupiah text such as ``Rp12.999.000`` as bigint; NULL unless only digits remain."""
    rest = F.replace(F.replace(col(c), F.lit("Rp"), F.lit("")), F.lit("."), F.lit(""))
    return F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint"))


def query_param(url: Column | str, name: str) -> Column:
    """Raw text of the first ``name=`` query parameter; '' when missing or blank."""
    return F.regexp_extract(col(url), rf"[?&]{name}=([^&#]*)", 1)


def int_param(url: Column | str, name: str) -> Column:
    """An integer query parameter; '' or missing gives NULL, as do non-integers."""
    raw = query_param(url, name)
    return F.when(raw.rlike(_INT_TEXT), raw.try_cast("bigint"))


def path_after(url: Column | str, marker: str) -> Column:
    """The path of ``url`` after ``marker`` (such as ``/p/``) up to ``?``; NULL without it."""
    pattern = rf"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*{marker}([^?]*)"
    return empty_to_null(F.regexp_extract(col(url), pattern, 1))


def last_segment(url: Column | str) -> Column:
    """Text after the last ``/``; a query string stays part of it."""
    return F.substring_index(col(url), "/", -1)


def canonical_get(url: Column | str) -> Column:
    """Canonical identity of a GET URL.

    Drops the fragment, lower-cases scheme and host, keeps the path, and sorts query
    parameters by name, then value.
    """
    u = F.regexp_replace(col(url), r"#.*$", "")
    head = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)
    rest = F.substring(u, F.length(head) + 1, 1 << 30)
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    pairs = F.filter(F.split(query, "&"), lambda p: p != "")
    parts = F.transform(
        pairs,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(F.locate("=", p) > 0, F.substring(p, F.locate("=", p) + 1, 1 << 30))
            .otherwise(F.lit("")).alias("v"),
            p.alias("p"),
        ),
    )
    ordered = F.transform(F.array_sort(parts), lambda s: s["p"])
    sorted_query = F.when(F.size(pairs) > 0, F.concat(F.lit("?"), F.array_join(ordered, "&"))).otherwise(F.lit(""))
    # A query without '&' has at most one parameter and is already in order.
    canon_query = (F.when(query == "", F.lit("")).when(~query.contains("&"), F.concat(F.lit("?"), query))
                   .otherwise(sorted_query))
    return F.concat(F.lower(head), path, canon_query)


def present(df, keep, value: Column, alias: str):
    """Rows of ``df`` whose ``value`` is not NULL, as ``keep`` plus ``alias``.

    ``where(value IS NOT NULL)`` after a projection would be pushed below it and make
    Catalyst evaluate an expensive ``value`` (a whole-document parse) twice. A generator is
    not crossed by filter pushdown, so exploding the one-element array of present values
    evaluates it once.
    """
    return df.select(*keep, F.explode(F.filter(F.array(value), lambda x: x.isNotNull())).alias(alias))
