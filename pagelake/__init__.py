"""pagelake: Spark jobs that turn a paginated JSON listing into lake tables.

Layers:

* bronze - the accepted API pages, kept as raw JSON text, one file per page;
* silver - one typed, cleaned record per entity id, partitioned by country;
* gold   - entity counts per country and type.

Every step is a function from DataFrame to DataFrame (``operators``), built
from column expressions (``functions``) and wired to storage (``sources``) by
the jobs and reports in ``plans``; ``streaming`` keeps the same tables current
as files or responses arrive.
"""

from pagelake.spec import BREWERIES, RECORD_COLUMNS, RECORD_SCHEMA, TableSpec

__all__ = ["BREWERIES", "RECORD_COLUMNS", "RECORD_SCHEMA", "TableSpec"]
