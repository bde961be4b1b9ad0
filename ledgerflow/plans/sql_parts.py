"""DuckDB SQL fragments used to state what the sales queries return.

The check queries are plain SQL over views named after the raw tables; these
fragments keep their arithmetic identical to the Spark expressions: 64-bit
revenue, strict date parsing and exact half-up rounding of integer ratios.
"""

from __future__ import annotations

REVENUE = "(CAST(price AS BIGINT) * CAST(quantity AS BIGINT))"


def strict_date(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z') "
            f"THEN TRY_CAST({col} AS DATE) END)")


def ratio_half_up(num: str, den: str, places: int) -> str:
    """Exact num/den rounded half away from zero, as DOUBLE; null when den is 0."""
    s = 10 ** places
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
            f"CAST((abs(CAST({num} AS HUGEINT)) * {2 * s} + abs(CAST({den} AS HUGEINT))) "
            f"// (2 * abs(CAST({den} AS HUGEINT))) AS DOUBLE) / {s} END)")


def mean_half_up(expr: str, places: int = 2) -> str:
    return ratio_half_up(f"sum({expr})", f"count({expr})", places)


def big_sum(expr: str) -> str:
    return f"CAST(sum({expr}) AS BIGINT)"


ORDER_DATE = strict_date("order_date")
