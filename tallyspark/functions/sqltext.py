"""SQL text for exact rounded ratios, used by the reference SQL that checks the reports.

The reference SQL runs on DuckDB, whose decimal division returns a double. The
expressions here keep the ratio exact by integer division on HUGEINT, mirroring
``functions.exact.ratio``.
"""

from __future__ import annotations


def exact_ratio_sql(n: str, d: str, places: int, scale: int = 1, n_scale: int = 0, d_scale: int = 0,
                    precision: int = 20) -> str:
    """``scale * n / d`` rounded once half away from zero, NULL when ``d`` is 0.

    ``n`` and ``d`` are SQL expressions with ``n_scale`` and ``d_scale`` decimal places.
    """
    big_n = f"CAST(({n}) * {10 ** n_scale} AS HUGEINT)"
    big_d = f"CAST(({d}) * {10 ** d_scale} AS HUGEINT)"
    a = f"({big_n} * {scale * 10 ** (d_scale + places)})"
    b = f"({big_d} * {10 ** n_scale})"
    units = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{units} ELSE {units} END)"
    step = "1" if places == 0 else f"0.{'0' * (places - 1)}1"
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{places})) END)"
    )
