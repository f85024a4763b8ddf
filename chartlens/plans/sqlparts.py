"""Reusable fragments for the DuckDB reference SQL kept beside the jobs.

The reference SQL states what a job returns in another engine's dialect; tests run it over the
same Parquet tables and compare. These fragments mirror the column rules in
``chartlens.functions.columns``.
"""

#: Unicode white space at an end of a string (RE2 syntax).
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def clean_text_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN {t} <> 'nan' THEN {t} END)"


def rel_sql(x: str = "album_release_date") -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({x} AS DATE) END)")


def finite_sql(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def round_sql(x: str, d: int) -> str:
    s = 10 ** d
    return f"(round_even(({x}) * {s}, 0) / {s})"
