"""SQL fragments for the DuckDB statements that state what each report returns.

Each report module keeps, next to its function, a constant holding one SQL
statement over views named factsalesorder, dimproduct, dimcustomer and dimdate.
The tests run those statements in DuckDB and compare their rows with the
Spark report. The fragments here keep the date-key and rounding rules the same
in every statement.
"""

from __future__ import annotations


def valid_key(k: str) -> str:
    """SQL test that ``k`` is an eight-digit yyyyMMdd key of a real day."""
    y, m, d = f"({k} // 10000)", f"(({k} // 100) % 100)", f"({k} % 100)"
    leap = f"({y} % 4 = 0 AND ({y} % 100 <> 0 OR {y} % 400 = 0))"
    dim = f"CASE WHEN {m} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return f"({k} BETWEEN 10000101 AND 99991231 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND {dim})"


def key_year(k: str) -> str:
    return f"CAST({k} // 10000 AS INTEGER)"


def key_month(k: str) -> str:
    return f"CAST(({k} // 100) % 100 AS INTEGER)"


def rounded_quotient(num: str, den: str, factor: int = 1, result: str = "DECIMAL(38,2)") -> str:
    """round(num * factor / den, 2) half away from zero, from the exact quotient; null on 0."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    cents = f"((200 * {factor} * abs({n}) + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
    return (f"CAST(CASE WHEN ({den}) = 0 THEN NULL "
            f"ELSE CAST({sign} * {cents} AS DECIMAL(36,0)) * 0.01 END AS {result})")
