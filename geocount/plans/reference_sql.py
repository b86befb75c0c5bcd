"""Reference SQL for DuckDB, written independently of the Spark plans, to test them.

Each statement resolves locations the slow, obvious way: for every distinct
text, a correlated subquery scans the whole rule list for the lowest matching
priority.  ``{rules}`` stands for the rule table; :func:`render` fills in the
default rules as a VALUES list, or a caller's rule table by name.
"""

from __future__ import annotations

from geocount.gazetteer import default_rule_rows


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def default_rules_values() -> str:
    """The default rules as a DuckDB ``VALUES`` relation."""
    rows = ",\n".join(
        f"({p}, {_quote(tier)}, {_quote(kind)}, {_quote(term)}, {_quote(label)})"
        for p, tier, kind, term, label in default_rule_rows()
    )
    return f"(SELECT * FROM (VALUES\n{rows}\n) AS r(priority, tier, kind, term, label))"


def render(sql: str, rules: str | None = None) -> str:
    """Fill ``{rules}`` with the default rules, or with the named rule table."""
    return sql.replace("{rules}", rules if rules else default_rules_values())


# Shared: the winning rule of every distinct non-empty text, with its rows.
RESOLVED_TEXTS_CTE = """
texts AS (
    SELECT location, count(*) AS n
    FROM members
    WHERE location IS NOT NULL AND length(location) > 0
    GROUP BY location
),
best AS (
    SELECT t.location, t.n,
        (SELECT r.priority FROM {rules} r
         WHERE (r.kind = 'suffix' AND position(',' IN t.location) > 0
                AND regexp_replace(string_split(rtrim(t.location, ','), ',')[-1],
                                   '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = r.term)
            OR (r.kind = 'contains' AND contains(lower(t.location), lower(r.term)))
         ORDER BY r.priority LIMIT 1) AS priority
    FROM texts t
),
resolved AS (
    SELECT b.location, b.n, r.label, r.tier, coalesce(r.label, b.location) AS result
    FROM best b LEFT JOIN {rules} r ON r.priority = b.priority
)
"""

COUNTRY_REPORT_SQL = (
    "WITH" + RESOLVED_TEXTS_CTE + """
SELECT result AS location, CAST(sum(n) AS BIGINT) AS count
FROM resolved GROUP BY result HAVING sum(n) > 3
"""
)

LOCATION_COUNTS_SQL = (
    "WITH" + RESOLVED_TEXTS_CTE + """
SELECT result AS location, CAST(sum(n) AS BIGINT) AS count
FROM resolved GROUP BY result
"""
)

LOCATION_RESOLUTION_SQL = (
    "WITH" + RESOLVED_TEXTS_CTE + """
SELECT location, label, coalesce(tier, 'none') AS tier, CAST(n AS BIGINT) AS profiles
FROM resolved
"""
)

CUSTOM_RULES_RESOLUTION_SQL = (
    "WITH" + RESOLVED_TEXTS_CTE + """
SELECT b.location, r.label, CAST(b.priority AS INTEGER) AS priority, CAST(b.n AS BIGINT) AS profiles
FROM best b LEFT JOIN {rules} r ON r.priority = b.priority
"""
)

REPUTATION_BY_COUNTRY_SQL = (
    "WITH" + RESOLVED_TEXTS_CTE + """
SELECT r.result AS location,
       CAST(count(*) AS BIGINT) AS profiles,
       CAST(sum(m.reputation) AS BIGINT) AS total_reputation,
       CAST(sum(m.reputation) AS DOUBLE) / count(*) AS mean_reputation,
       CAST(max(m.reputation) AS BIGINT) AS max_reputation
FROM members m JOIN resolved r ON r.location = m.location
GROUP BY r.result
"""
)

LOCATED_PROFILE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count
FROM members WHERE location IS NOT NULL AND length(location) > 0
"""

UNPARSEABLE_LOCATION_ROWS_SQL = """
SELECT id, location FROM members WHERE regexp_full_match(location, ',+')
"""

DEDUPE_CHANGE_FEED_SQL = """
SELECT DISTINCT change_id, member_id, site_id, op, location, changed_at, received_at
FROM profile_changes
"""

CHANGE_ARRIVAL_LATENESS_SQL = """
WITH feed AS (
    SELECT DISTINCT change_id, changed_at, received_at FROM profile_changes
), timed AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, change_id,
           (epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0 AS delay
    FROM feed
)
SELECT day,
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_changes,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS skewed_changes,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM timed GROUP BY day
"""

RULE_CONFUSION_MATRIX_SQL = """
WITH labelled AS (
    SELECT l.country AS actual,
        (SELECT r.label FROM {rules} r
         WHERE (r.kind = 'suffix' AND position(',' IN l.location) > 0
                AND regexp_replace(string_split(rtrim(l.location, ','), ',')[-1],
                                   '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = r.term)
            OR (r.kind = 'contains' AND contains(lower(l.location), lower(r.term)))
         ORDER BY r.priority LIMIT 1) AS predicted
    FROM hand_labels l
)
SELECT actual, predicted, CAST(count(*) AS BIGINT) AS labels FROM labelled GROUP BY actual, predicted
"""

NORMALIZED_PROFILES_SQL = (
    "WITH" + RESOLVED_TEXTS_CTE + """
SELECT m.id, m.location, r.result AS country
FROM members m JOIN resolved r ON r.location = m.location
"""
)

SOURCE_BINDING_SQL = """
SELECT CAST(id AS BIGINT) AS id, CAST(location AS VARCHAR) AS location FROM members
"""
