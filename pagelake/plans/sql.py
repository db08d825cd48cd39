"""SQL fragments shared by the reference queries that state what the reports return.

The reference queries are plain SQL over tables registered under their own
names (``landed_records``, ``page_responses``, ``harvest_runs``); they run on
DuckDB in the tests and spell out every NULL ordering.
"""

from pagelake.spec import RECORD_COLUMNS

# Unicode white space (the White_Space property) as an RE2 class body.
WHITE_SPACE = "\\t\\n\\x0B\\f\\r \\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"

RECORD_LIST = ", ".join(RECORD_COLUMNS)

# The survivor order: every record column but the id, ascending, NULLs last.
SURVIVOR_ORDER = ", ".join(f"{c} NULLS LAST" for c in RECORD_COLUMNS[1:])

SILVER_COLUMNS = ", ".join(
    "nullif(trim(country, ' '), '') AS country" if c == "country" else c for c in RECORD_COLUMNS
)


def silver_of(source: str, by: str = "") -> str:
    """Silver of ``source``: complete rows, one per id (and per ``by``), country trimmed."""
    part = f"{by}, id" if by else "id"
    lead = f"{by}, " if by else ""
    return f"""
SELECT {lead}{SILVER_COLUMNS}
FROM (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {SURVIVOR_ORDER}) AS rn
  FROM {source}
  WHERE country IS NOT NULL AND brewery_type IS NOT NULL
) ranked
WHERE rn = 1"""


SILVER = silver_of("landed_records")
