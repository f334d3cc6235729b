"""DuckDB SQL equivalents of the queries in ``access``."""

from airledger.plans.shared_sql import (
    IS_REQUEST,
    LAYOUT_PREFIX,
    LOCATION_DAY_FROM_KEY,
    REQUESTS_CTE,
)

_REQUEST_COLUMNS = 'date, ip, "user", method, key, agent, log'

_LOG_OBJECTS = r"""log_objects AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY log_key) AS position
    FROM (
        SELECT log_key, regexp_extract(log_key, '^fetches(\d{4}-\d\d-\d\d-\d\d)', 1) AS label,
            count(*) AS lines
        FROM access_log_lines GROUP BY ALL
    )
    WHERE label <> '' QUALIFY position <= 5
)"""

PARSE_ACCESS_LOGS = f"WITH {REQUESTS_CTE} SELECT {_REQUEST_COLUMNS} FROM requests"

ACCESS_LOG_REJECTS = (
    f"SELECT * FROM access_log_lines WHERE line <> '' AND NOT {IS_REQUEST}"
)

ACCESS_LOG_COUNTS = f"""
WITH {REQUESTS_CTE},
pairs AS (
    SELECT unnest(['user', 'ip', 'agent', 'method']) AS dimension,
        unnest(["user", ip, agent, method]) AS value
    FROM requests
)
SELECT dimension, value, count(*) AS requests,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value) AS position
FROM pairs GROUP BY dimension, value
"""

ACCESS_LOG_SAMPLE_REPORT = f"""
WITH {REQUESTS_CTE}, {_LOG_OBJECTS}
SELECT {_REQUEST_COLUMNS} FROM requests JOIN log_objects ON log = log_key
WHERE label IN (SELECT label FROM log_objects GROUP BY label ORDER BY md5(label) LIMIT 30)
"""

SAMPLE_LOG_CALENDAR = f"""
WITH {_LOG_OBJECTS},
dated AS (SELECT *, try_strptime(label, '%Y-%m-%d-%H') AS t FROM log_objects),
picked AS (
    SELECT 'daily' AS schedule, * FROM dated WHERE hour(t) = 12
    UNION ALL SELECT 'semi_monthly', * FROM dated
        WHERE hour(t) = 6 AND (day(t) = 15 OR t::DATE = last_day(t))
    UNION ALL SELECT 'two_monthly', * FROM dated
        WHERE hour(t) = 6 AND t::DATE = last_day(t) AND month(t) IN (1, 3, 5, 7, 9, 11)
    UNION ALL SELECT 'half_yearly', * FROM dated
        WHERE hour(t) = 6 AND day(t) = 15 AND month(t) IN (3, 9)
)
SELECT schedule, log_key, timezone('UTC', t) AS hour, position::INTEGER AS position, lines
FROM picked
"""

DOWNLOADS_BY_LOCATION = f"""
WITH {REQUESTS_CTE}
SELECT sensor_nodes_id, site_name, provider, count(*) AS downloads, count(DISTINCT ip) AS clients,
    count(DISTINCT day) AS days, sum(bytes)::BIGINT AS bytes_sent
FROM (SELECT *, {LOCATION_DAY_FROM_KEY} FROM requests) LEFT JOIN sensor_nodes USING (sensor_nodes_id)
WHERE method = 'REST.GET.OBJECT' AND status IN (200, 206) AND day IS NOT NULL
GROUP BY ALL
"""

UNREAD_STORAGE = f"""
WITH {REQUESTS_CTE},
asked AS (
    SELECT try(url_decode(key)) AS key, count(*) AS times FROM requests
    WHERE method = 'REST.GET.OBJECT' AND regexp_full_match(key, '([^%]|%[0-9A-Fa-f]{{2}})*')
    GROUP BY ALL
)
SELECT {LAYOUT_PREFIX} AS prefix, count(*) AS objects, sum(size)::BIGINT AS total_bytes,
    coalesce(sum(times), 0)::BIGINT AS requests, count(*) FILTER (times IS NULL) AS unread_objects,
    coalesce(sum(size) FILTER (times IS NULL), 0)::BIGINT AS unread_bytes
FROM object_listing LEFT JOIN asked USING (key) WHERE bucket = 'air-archive' GROUP BY ALL
"""
