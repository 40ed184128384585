"""DuckDB reference SQL for the page queries."""

from plaudit.operators.pages import NOT_FOUND_MARKER

MISSING_PAGE_FLAGS = f"""
SELECT DISTINCT snapshot_id, url, contains(html, '{NOT_FOUND_MARKER}') AS page_missing FROM page_snapshots
"""

AVAILABILITY = f"""
SELECT DISTINCT snapshot_id, url, fetched_at, NOT contains(html, '{NOT_FOUND_MARKER}') AS available
FROM page_snapshots WHERE html IS NOT NULL
"""

AVAILABILITY_INTERVALS = f"""
WITH marked AS (
    SELECT *, available IS DISTINCT FROM lag(available) OVER (PARTITION BY url ORDER BY fetched_at, snapshot_id)
        AS starts_spell
    FROM ({AVAILABILITY})
), numbered AS (
    SELECT *, sum(starts_spell::INT) OVER (PARTITION BY url ORDER BY fetched_at, snapshot_id)::BIGINT AS spell_no
    FROM marked
)
SELECT url, spell_no, available, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_snapshots
FROM numbered GROUP BY url, spell_no, available
"""
