"""SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

They restate the column functions in plain SQL so that tests can compare a
job with an independent formulation over the same tables.
"""

from __future__ import annotations

# Unicode White_Space as an RE2 character class, as in starload.functions.text.
WS = (r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_ws(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def clean(c: str) -> str:
    return f"trim(trim(trim({strip_ws(c)}, '\"'), '{{}}'), '()')"


def blank_null(c: str) -> str:
    return f"CASE WHEN NOT regexp_full_match({c}, '{WS}*') THEN {c} END"


def guid(c: str) -> str:
    hex32 = "[0-9A-Fa-f]{32}"
    hyph = "[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
    canon = (f"regexp_replace(lower(replace({c}, '-', '')), '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', "
             r"'\1-\2-\3-\4-\5')")
    return (f"CASE WHEN regexp_full_match({c}, '{hex32}') OR regexp_full_match({c}, '{hyph}') "
            f"THEN {canon} END")


def channel(flag: str) -> str:
    return f"CASE WHEN {flag} THEN 'Online' ELSE 'Offline' END"


FEED_COLUMNS = ["customer_id", "person_id", "store_id", "territory_id", "rowguid", "account_number",
                "modified_date"]


def cleaned_feed() -> str:
    cols = []
    for c in FEED_COLUMNS:
        expr = blank_null(clean(c))
        if c == "rowguid":
            expr = guid(expr)
        cols.append(f"{expr} AS {c}")
    return "SELECT " + ", ".join(cols) + " FROM customer_feed"
