"""Builders for reference SQL text (DuckDB dialect) mirroring the Column helpers.

The scoring formulas are written once in Python and rendered to SQL so the
reference queries used in tests evaluate the same floating-point expression
tree, in the same order, as the Spark operators.
"""

from __future__ import annotations


def num(x: float) -> str:
    """A double literal (plain decimals are DECIMAL in SQL)."""
    return f"{float(x)!r}e0" if "e" not in repr(float(x)) else f"CAST({float(x)!r} AS DOUBLE)"


def clip(x: str, lo: float = 0.0, hi: float = 100.0) -> str:
    return (f"(CASE WHEN ({x}) IS NULL OR isnan(CAST(({x}) AS DOUBLE)) THEN NULL "
            f"ELSE least(greatest(CAST(({x}) AS DOUBLE), {num(lo)}), {num(hi)}) END)")


def r2(x: str) -> str:
    return f"(round_even(({x}) * 100e0, 0) / 100e0)"


def latest(table: str, key: str, order: str) -> str:
    """Newest row per key."""
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order} DESC) = 1)")


def is_number(x: str) -> str:
    return f"(({x}) IS NOT NULL AND NOT isnan(CAST(({x}) AS DOUBLE)))"


def histogram_sql(table: str, col: str, bins: int, count_name: str, group: str | None = None) -> str:
    """CTE tail computing an equal-width histogram like ``equal_width_histogram``."""
    g = f"{group}, " if group else ""
    on = f"v.{group} = st.{group}" if group else "TRUE"
    gsel = f"st.{group}, " if group else ""
    edge = (lambda i: f"(CASE WHEN ({i}) >= {bins} THEN st.hi ELSE CAST(({i}) AS DOUBLE) * "
            f"((st.hi - st.lo) / {bins}e0) + st.lo END)")
    guess = (f"least(greatest(CAST(floor((v.x - st.lo) * ({bins}e0 / (st.hi - st.lo))) AS INTEGER), 0), "
             f"{bins - 1})")
    return f"""
v AS (SELECT {g}CAST({col} AS DOUBLE) AS x FROM {table} WHERE {is_number(col)}),
st0 AS (SELECT {g}min(x) AS a, max(x) AS b FROM v {'GROUP BY ' + group if group else ''}),
st AS (SELECT {g}CASE WHEN a = b THEN a - 0.5e0 ELSE a END AS lo,
              CASE WHEN a = b THEN b + 0.5e0 ELSE b END AS hi FROM st0),
g1 AS (SELECT {gsel}v.x, st.lo, st.hi, {guess} AS k FROM v JOIN st ON {on}),
g2 AS (SELECT *, CASE WHEN x < {edge('k').replace('st.', '')} THEN k - 1 ELSE k END AS k2 FROM g1),
g3 AS (SELECT *, CASE WHEN k2 < {bins - 1} AND x >= {edge('k2 + 1').replace('st.', '')}
                  THEN k2 + 2 ELSE k2 + 1 END AS bin FROM g2),
cnt AS (SELECT {g}bin, count(*) AS c FROM g3 GROUP BY {g}bin),
frame AS (SELECT {gsel}CAST(i AS INTEGER) AS bin,
                 CAST(i - 1 AS DOUBLE) * ((st.hi - st.lo) / {bins}e0) + st.lo AS lo,
                 CASE WHEN i = {bins} THEN st.hi ELSE CAST(i AS DOUBLE) * ((st.hi - st.lo) / {bins}e0) + st.lo END AS hi
          FROM st, range(1, {bins + 1}) r(i))
SELECT {'frame.' + group + ', ' if group else ''}frame.bin, frame.lo, frame.hi,
       CAST(coalesce(cnt.c, 0) AS BIGINT) AS {count_name}
FROM frame LEFT JOIN cnt ON frame.bin = cnt.bin {('AND frame.' + group + ' = cnt.' + group) if group else ''}"""
