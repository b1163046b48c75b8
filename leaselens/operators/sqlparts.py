"""Shared fragments of the DuckDB check SQL used to test the jobs.

The check queries are written independently of the Spark code, over views
named after the tables, and state what each job returns.
"""

# dotted IPv4 text of ip_num (NULL stays NULL)
IP_TEXT = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE "
    "CAST(({c} >> 24) & 255 AS VARCHAR) || '.' || CAST(({c} >> 16) & 255 AS VARCHAR)"
    " || '.' || CAST(({c} >> 8) & 255 AS VARCHAR) || '.' || CAST({c} & 255 AS VARCHAR) END"
)

# named: a display name ('' counts) or a host name other than 'blank'
NAMED = "(d.display_name IS NOT NULL OR coalesce(lower(rtrim(d.hostname)) <> 'blank', false))"

SENTINEL = "TIMESTAMP '1970-01-01 00:00:01'"
AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"
FRESH = f"(d.lease_time > {AS_OF} - INTERVAL 7 DAY)"
