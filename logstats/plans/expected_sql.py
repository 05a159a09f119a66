"""What the pipeline's queries return, stated as DuckDB SQL over the input tables.

These statements are an independent second implementation, written in a
different engine and dialect, used by the tests to check the Spark plans. Each
reads the input tables registered as views under their own names
(``formatted_lines``, ``access_lines``, ``ip_ranges``, ...). They are not used
by the Spark jobs.
"""

from __future__ import annotations

SITE_PREFIX = "http://www.course.example/"
_P = SITE_PREFIX
_PLEN = len(SITE_PREFIX)

# Formatted lines with their parsed fields and first failing check; the
# source is a table or CTE with ``file_name, line_no, line``.
_CLASSIFIED_TEMPLATE = f"""
  fl_split AS (
    SELECT file_name, line_no, line,
           string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f
    FROM @SOURCE@
  ),
  fl_fields AS (
    SELECT file_name, line_no, line, len(f) AS n,
           f[1] AS time, f[2] AS url, f[4] AS ip,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS traffic,
           CASE WHEN strpos(f[2], '{_P}') > 0
                THEN regexp_replace(substr(f[2], strpos(f[2], '{_P}') + {_PLEN}), '/+$', '') END AS path
    FROM fl_split
  ),
  fl_typed AS (
    SELECT *, coalesce(strpos(path, '/') > 0, false) AS multi,
           split_part(path, '/', 1) AS seg1, split_part(path, '/', 2) AS seg2
    FROM fl_fields
  ),
  classified AS (
    SELECT file_name, line_no, line, url, ip, time, traffic,
           CASE WHEN multi THEN seg1 ELSE '' END AS cms_type,
           CASE WHEN NOT multi THEN CAST(0 AS BIGINT)
                WHEN regexp_full_match(seg2, '[+-]?[0-9]+') THEN TRY_CAST(seg2 AS BIGINT) END AS cms_id,
           replace(substr(time, 1, 10), '-', '') AS day,
           CASE WHEN n < 4 THEN 'short_line'
                WHEN traffic IS NULL THEN 'bad_traffic'
                WHEN path IS NULL THEN 'off_site_url'
                WHEN multi AND NOT coalesce(regexp_full_match(seg2, '[+-]?[0-9]+')
                                            AND TRY_CAST(seg2 AS BIGINT) IS NOT NULL, false)
                     THEN 'bad_cms_id'
                WHEN length(time) < 10 THEN 'bad_time'
           END AS reason
    FROM fl_typed
  )"""


def classified_sql(source: str) -> str:
    return _CLASSIFIED_TEMPLATE.replace("@SOURCE@", source)


CLASSIFIED_FORMATTED_LINES_SQL = classified_sql("formatted_lines")

# Address text to number, null unless a dotted quad of octets 0-255.
_IP_NUM = """CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
            AND CAST(split_part({ip}, '.', 1) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 2) AS BIGINT) <= 255
            AND CAST(split_part({ip}, '.', 3) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 4) AS BIGINT) <= 255
       THEN CAST(split_part({ip}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({ip}, '.', 2) AS BIGINT) * 65536
          + CAST(split_part({ip}, '.', 3) AS BIGINT) * 256 + CAST(split_part({ip}, '.', 4) AS BIGINT) END"""


def ip_number_sql(ip: str) -> str:
    return _IP_NUM.format(ip=ip)



def _facts_cte(classified: str) -> str:
    return f"""WITH {classified},
  kept AS (
    SELECT *, {ip_number_sql('ip')} AS ip_num FROM classified WHERE reason IS NULL
  ),
  facts AS (
    SELECT k.url, k.cms_type, k.cms_id, k.traffic, k.ip,
           coalesce(r.city, 'unknown') AS city, k.time, k.day
    FROM kept k LEFT JOIN ip_ranges r ON k.ip_num BETWEEN r.ip_start AND r.ip_end
  )"""


# The access fact table of the formatted log, city included.
ACCESS_FACTS_CTE_SQL = _facts_cte(CLASSIFIED_FORMATTED_LINES_SQL)

ACCESS_FACTS_SQL = ACCESS_FACTS_CTE_SQL + "\nSELECT * FROM facts"

REJECTED_LOG_LINES_SQL = (
    f"WITH {CLASSIFIED_FORMATTED_LINES_SQL}\nSELECT line, reason FROM classified WHERE reason IS NOT NULL"
)

_V = "cms_type = 'video'"

CITY_VIDEO_VISITS_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day, city, cms_id, count(*) AS times FROM facts WHERE {_V} GROUP BY ALL"""

CITY_TOP_VIDEOS_SQL = ACCESS_FACTS_CTE_SQL + f""",
  c AS (SELECT day, city, cms_id, count(*) AS times FROM facts WHERE {_V} GROUP BY ALL)
SELECT day, city, cms_id, times,
       CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
FROM c QUALIFY times_rank <= 3"""

VIDEO_VISITS_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day, cms_id, count(*) AS times FROM facts WHERE {_V} GROUP BY ALL
ORDER BY times DESC, day, cms_id"""

VIDEO_TRAFFIC_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM facts WHERE {_V} GROUP BY ALL
ORDER BY traffics DESC, day, cms_id"""

TOTAL_TRAFFIC_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT CAST(sum(traffic) AS BIGINT) AS traffics FROM facts WHERE {_V} AND day = '20240315'"""

VIDEO_VISITS_FOR_DAY_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day, cms_id, count(*) AS times FROM facts WHERE {_V} AND day = '20240315' GROUP BY ALL
ORDER BY times DESC, cms_id"""

TOP_VIDEOS_OVERALL_SQL = ACCESS_FACTS_CTE_SQL + f""",
  c AS (SELECT cms_id, count(*) AS times FROM facts WHERE {_V} GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY times DESC, cms_id) AS INTEGER) AS rank, cms_id, times
FROM c QUALIFY rank <= 20 ORDER BY rank"""

DAILY_TRAFFIC_SUMMARY_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day, count(*) AS visits, count(*) FILTER (WHERE {_V}) AS videos,
       count(DISTINCT ip) AS visitors, CAST(sum(traffic) AS BIGINT) AS traffic
FROM facts GROUP BY day"""

CONTENT_TYPE_MIX_SQL = ACCESS_FACTS_CTE_SQL + """
SELECT day, cms_type, count(*) AS visits, CAST(sum(traffic) AS BIGINT) AS traffic
FROM facts GROUP BY ALL"""

CITY_TRAFFIC_SQL = ACCESS_FACTS_CTE_SQL + """
SELECT day, city, count(*) AS visits, CAST(sum(traffic) AS BIGINT) AS traffic
FROM facts GROUP BY ALL"""

HOURLY_VISITS_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day,
       CASE WHEN regexp_full_match(substr(time, 12, 2), '[0-9]{{2}}') THEN CAST(substr(time, 12, 2) AS INTEGER) END AS hour,
       count(*) AS visits
FROM facts WHERE {_V} GROUP BY ALL"""

UNKNOWN_CITY_SHARE_SQL = ACCESS_FACTS_CTE_SQL + """
SELECT day, count(*) AS rows, count(*) FILTER (WHERE city = 'unknown') AS unknown_rows,
       CAST(count(*) FILTER (WHERE city = 'unknown') AS DOUBLE) / count(*) AS share
FROM facts GROUP BY day"""

VIDEO_UNIQUE_VISITORS_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day, cms_id, count(DISTINCT ip) AS visitors FROM facts WHERE {_V} GROUP BY ALL"""

TOP_VISITORS_BY_TRAFFIC_SQL = ACCESS_FACTS_CTE_SQL + """,
  t AS (SELECT day, ip, CAST(sum(traffic) AS BIGINT) AS traffic, count(*) AS rows FROM facts GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY traffic DESC, ip COLLATE "binary") AS INTEGER) AS rank,
       ip, traffic, rows
FROM t QUALIFY rank <= 10"""

CRAWLER_SHARE_SQL = ACCESS_FACTS_CTE_SQL + """,
  per_ip AS (SELECT day, ip, count(*) AS visits, sum(traffic) AS traffic FROM facts GROUP BY day, ip),
  totals AS (SELECT day, CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(traffic) AS BIGINT) AS traffic
             FROM per_ip GROUP BY day),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY visits DESC, ip COLLATE "binary" ASC NULLS FIRST) AS rn
             FROM per_ip),
  busiest AS (SELECT day, CAST(sum(visits) AS BIGINT) AS top_visits, CAST(sum(traffic) AS BIGINT) AS top_traffic
              FROM ranked WHERE rn <= 10 GROUP BY day)
SELECT t.day, t.visits, b.top_visits,
       CASE WHEN t.visits <> 0 THEN CAST(b.top_visits AS DOUBLE) / t.visits END AS visit_share,
       t.traffic, b.top_traffic,
       CASE WHEN t.traffic <> 0 THEN CAST(b.top_traffic AS DOUBLE) / t.traffic END AS traffic_share
FROM totals t JOIN busiest b USING (day)"""

REJECT_REASONS_BY_FILE_SQL = f"""WITH {CLASSIFIED_FORMATTED_LINES_SQL},
  totals AS (SELECT file_name, count(*) AS file_rows FROM classified GROUP BY file_name)
SELECT c.file_name, c.reason, count(*) AS lines, CAST(count(*) AS DOUBLE) / any_value(t.file_rows) AS share
FROM classified c JOIN totals t USING (file_name)
WHERE c.reason IS NOT NULL GROUP BY c.file_name, c.reason"""

IP_CITY_LOOKUP_SQL = f"""WITH {CLASSIFIED_FORMATTED_LINES_SQL},
  ips AS (SELECT DISTINCT string_split(regexp_replace(line, '\\t+$', ''), chr(9))[4] AS ip
          FROM formatted_lines WHERE len(string_split(regexp_replace(line, '\\t+$', ''), chr(9))) >= 4),
  nums AS (SELECT ip, {ip_number_sql('ip')} AS ip_num FROM ips)
SELECT n.ip, n.ip_num, coalesce(r.city, 'unknown') AS city
FROM nums n LEFT JOIN ip_ranges r ON n.ip_num BETWEEN r.ip_start AND r.ip_end"""

URL_CONTENT_ID_SQL = f"""WITH u AS (
    SELECT DISTINCT string_split(regexp_replace(line, '\\t+$', ''), chr(9))[2] AS url
    FROM formatted_lines WHERE len(string_split(regexp_replace(line, '\\t+$', ''), chr(9))) >= 4
  ), p AS (
    SELECT url, CASE WHEN strpos(url, '{_P}') > 0
                THEN regexp_replace(substr(url, strpos(url, '{_P}') + {_PLEN}), '/+$', '') END AS path
    FROM u
  ), s AS (
    SELECT url, path, coalesce(strpos(path, '/') > 0, false) AS multi,
           split_part(path, '/', 1) AS seg1, split_part(path, '/', 2) AS seg2 FROM p
  ), t AS (
    SELECT url, path, multi, seg1,
           CASE WHEN NOT multi THEN CAST(0 AS BIGINT)
                WHEN regexp_full_match(seg2, '[+-]?[0-9]+') THEN TRY_CAST(seg2 AS BIGINT) END AS id
    FROM s
  )
SELECT url,
       CASE WHEN path IS NOT NULL AND id IS NOT NULL THEN CASE WHEN multi THEN seg1 ELSE '' END END AS cms_type,
       CASE WHEN path IS NOT NULL THEN id END AS cms_id
FROM t"""

# Raw lines: tokens, normalized time and the four formatted fields.
_RAW_TOKENS_CTE = """
  raw_tok AS (
    SELECT file_name, line_no, line, shipped_at, string_split(line, ' ') AS t FROM access_lines
  ),
  raw_time AS (
    SELECT *, t[4] || ' ' || t[5] AS raw_time,
           try_strptime(regexp_extract(t[4] || ' ' || t[5], '(?s)^(?:[^\\[]*\\[)?(.*)\\]', 1),
                        '%d/%b/%Y:%H:%M:%S %z') AS ts
    FROM raw_tok WHERE len(t) >= 12
  )"""

LOG_TIME_TO_EPOCH_SQL = f"""WITH {_RAW_TOKENS_CTE}
SELECT DISTINCT raw_time, coalesce(CAST(epoch_ms(ts) AS BIGINT), 0) AS epoch_ms FROM raw_time"""

NORMALIZE_LOG_TIME_SQL = f"""WITH {_RAW_TOKENS_CTE}
SELECT DISTINCT raw_time,
       coalesce(strftime(timezone('Asia/Shanghai', ts), '%Y-%m-%d %H:%M:%S'), '1970-01-01 08:00:00') AS time
FROM raw_time"""

FORMAT_ACCESS_LOG_SQL = f"""WITH {_RAW_TOKENS_CTE}
SELECT coalesce(strftime(timezone('Asia/Shanghai', ts), '%Y-%m-%d %H:%M:%S'), '1970-01-01 08:00:00') AS time,
       replace(t[12], '"', '') AS url, t[10] AS traffic, t[1] AS ip
FROM raw_time"""

DEDUPE_ACCESS_LINES_SQL = """
SELECT file_name, line_no, any_value(line) AS line, any_value(shipped_at) AS shipped_at
FROM access_lines GROUP BY file_name, line_no"""

LATE_LINES_BY_DAY_SQL = f"""WITH {_RAW_TOKENS_CTE},
  d AS (SELECT DISTINCT file_name, line_no,
               strftime(timezone('Asia/Shanghai', ts), '%Y%m%d') AS event_day,
               regexp_extract(file_name, 'access-([0-9]{{8}})', 1) AS file_day
        FROM raw_time WHERE ts IS NOT NULL)
SELECT event_day, file_day, count(*) AS lines FROM d
WHERE file_day <> '' AND file_day > event_day GROUP BY ALL"""

EDGE_NODE_LAG_SQL = f"""WITH {_RAW_TOKENS_CTE},
  f AS (SELECT file_name, line_no, split_part(file_name, '/', 1) AS edge_node,
               regexp_extract(file_name, 'access-([0-9]{{8}})', 1) AS ship_day,
               strftime(timezone('Asia/Shanghai', ts), '%Y%m%d') AS event_day,
               CAST(floor(epoch(shipped_at)) AS BIGINT) - CAST(epoch(ts) AS BIGINT) AS delay
        FROM raw_time WHERE ts IS NOT NULL),
  d AS (SELECT file_name, line_no, any_value(edge_node) AS edge_node, any_value(ship_day) AS ship_day,
               any_value(event_day) AS event_day, min(delay) AS delay
        FROM f WHERE ship_day <> '' GROUP BY file_name, line_no),
  r AS (SELECT *, row_number() OVER (PARTITION BY edge_node, ship_day ORDER BY delay) AS rn,
               count(*) OVER (PARTITION BY edge_node, ship_day) AS n FROM d)
SELECT edge_node, ship_day, any_value(n) AS lines, count(*) FILTER (WHERE ship_day > event_day) AS late_lines,
       min(delay) FILTER (WHERE rn = (n + 1) // 2) AS median_delay_sec
FROM r GROUP BY edge_node, ship_day"""

MERGE_IP_RANGES_SQL = """WITH o AS (
    SELECT *, lag(ip_end) OVER (ORDER BY ip_start) AS prev_end,
              lag(city) OVER (ORDER BY ip_start) AS prev_city
    FROM ip_ranges
  ), g AS (
    SELECT *, sum(CASE WHEN prev_end + 1 = ip_start AND prev_city = city THEN 0 ELSE 1 END)
              OVER (ORDER BY ip_start) AS grp
    FROM o
  )
SELECT min(ip_start) AS ip_start, max(ip_end) AS ip_end, any_value(city) AS city FROM g GROUP BY grp"""

IP_RANGE_CONFLICTS_SQL = """
SELECT a.ip_start AS a_start, a.ip_end AS a_end, b.ip_start AS b_start, b.ip_end AS b_end
FROM (SELECT *, row_number() OVER () AS rid FROM ip_ranges WHERE ip_start <= ip_end) a
JOIN (SELECT *, row_number() OVER () AS rid FROM ip_ranges WHERE ip_start <= ip_end) b
  ON a.rid <> b.rid AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
 AND (a.ip_start < b.ip_start OR (a.ip_start = b.ip_start AND (a.ip_end < b.ip_end
      OR (a.ip_end = b.ip_end AND a.rid < b.rid))))
UNION ALL
SELECT ip_start, ip_end, NULL, NULL FROM ip_ranges WHERE ip_start > ip_end"""

# ------------------------------------------------------- table programs

_STRICT_INT = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {t}) END"

PEOPLE_CTE_SQL = """WITH people AS (
    SELECT json_extract_string(line, '$.name') AS name,
           CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(line, '$.age') AS BIGINT) END AS age
    FROM people_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  )"""

STUDENTS_CTE_SQL = f"""WITH s AS (SELECT string_split(line, '|') AS f FROM student_lines),
  students AS (
    SELECT {_STRICT_INT.format(v='f[1]', t='BIGINT')} AS id, f[2] AS name, f[3] AS phone, f[4] AS email FROM s
  )"""

INFOS_CTE_SQL = f"""WITH s AS (SELECT string_split(line, ',') AS f FROM info_lines),
  infos AS (
    SELECT {_STRICT_INT.format(v='f[1]', t='BIGINT')} AS id, f[2] AS name,
           {_STRICT_INT.format(v='f[3]', t='INTEGER')} AS age FROM s
  )"""

JSON_SCAN_SQL = PEOPLE_CTE_SQL + "\nSELECT name, age FROM people"
PROJECT_COLUMNS_SQL = PEOPLE_CTE_SQL + "\nSELECT name FROM people"
PROJECT_COMPUTED_SQL = PEOPLE_CTE_SQL + "\nSELECT name, age + 10 AS age2 FROM people"
FILTER_COMPARISON_SQL = PEOPLE_CTE_SQL + "\nSELECT name, age FROM people WHERE age > 19"
GROUP_COUNT_SQL = PEOPLE_CTE_SQL + '\nSELECT age, count(*) AS "count" FROM people GROUP BY age'

DELIMITED_RECORD_SCHEMA_SQL = STUDENTS_CTE_SQL + "\nSELECT * FROM students"
RENAME_COLUMN_SQL = STUDENTS_CTE_SQL + "\nSELECT id, name AS student_name FROM students"
FILTER_EMPTY_STRING_SQL = STUDENTS_CTE_SQL + "\nSELECT * FROM students WHERE name = ''"
FILTER_MISSING_MARKERS_SQL = STUDENTS_CTE_SQL + "\nSELECT * FROM students WHERE name IN ('', 'NULL')"
FILTER_PREFIX_SQL = STUDENTS_CTE_SQL + "\nSELECT * FROM students WHERE starts_with(name, 'B')"
SORT_SINGLE_KEY_SQL = STUDENTS_CTE_SQL + '\nSELECT * FROM students ORDER BY name COLLATE "binary" DESC NULLS LAST'
SORT_MULTI_KEY_SQL = (
    STUDENTS_CTE_SQL + '\nSELECT * FROM students ORDER BY name COLLATE "binary" ASC NULLS FIRST, id DESC NULLS LAST'
)
INNER_SELF_JOIN_SQL = STUDENTS_CTE_SQL + """
SELECT l.id AS l_id, l.name AS l_name, l.phone AS l_phone, l.email AS l_email,
       r.id AS r_id, r.name AS r_name, r.phone AS r_phone, r.email AS r_email
FROM students l JOIN students r ON l.id = r.id"""

DELIMITED_EXPLICIT_SCHEMA_SQL = INFOS_CTE_SQL + "\nSELECT * FROM infos"
TEMP_VIEW_SQL_SQL = INFOS_CTE_SQL + "\nSELECT * FROM infos WHERE age > 30"

PARQUET_SCAN_SQL = "SELECT name, favorite_color FROM profiles"
JSON_SINK_SQL = PARQUET_SCAN_SQL
CATALOG_SQL_SQL = "SELECT empno, ename, sal FROM employees"
CATALOG_TABLE_SCAN_SQL = "SELECT * FROM employees"
FEDERATED_JOIN_SQL = """
SELECT e.empno, e.ename, e.deptno, d.dname FROM employees e JOIN departments d ON e.deptno = d.deptno"""

TEXT_SCAN_SQL = "SELECT regexp_replace(line, '\\r$', '') AS value FROM access_lines"

CSV_SCAN_INFER_SQL = """WITH p AS (
    SELECT json_extract_string(line, '$.name') AS name,
           CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(line, '$.age') AS BIGINT) END AS age,
           json_extract_string(line, '$.job') AS job
    FROM people_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  )
SELECT name, CAST(age AS INTEGER) AS age, nullif(job, '') AS job FROM p
WHERE name IS NOT NULL AND NOT regexp_matches(name, '[,"\\r\\n]')"""

TYPED_VIEW_SQL = "WITH c AS (" + CSV_SCAN_INFER_SQL + ") SELECT name FROM c"

PARTITIONED_SCAN_SQL = ACCESS_FACTS_SQL
COMPRESSED_PARQUET_SINK_SQL = ACCESS_FACTS_SQL
OVERWRITE_PARQUET_SINK_SQL = ACCESS_FACTS_SQL

COMPACTED_PARQUET_SINK_SQL = ACCESS_FACTS_CTE_SQL + """
SELECT day, CAST(1 AS INTEGER) AS files, count(*) AS rows FROM facts GROUP BY day"""

REPLACE_FACT_DAYS_SQL = ACCESS_FACTS_CTE_SQL + """,
  batch AS (
    SELECT k.url, k.cms_type, k.cms_id, k.traffic, k.ip, coalesce(r.city, 'unknown') AS city, k.time, k.day
    FROM kept k LEFT JOIN ip_ranges r ON k.ip_num BETWEEN r.ip_start AND r.ip_end
    WHERE k.file_name LIKE '%-000' AND k.day = '20240315'
  )
SELECT * FROM facts WHERE day <> '20240315'
UNION ALL
SELECT * FROM batch"""

DAILY_REPORTS_SQL = ACCESS_FACTS_CTE_SQL + """,
  d AS (SELECT * FROM facts WHERE day = '20240315' AND cms_type = 'video'),
  c AS (SELECT city, cms_id, count(*) AS times FROM d GROUP BY ALL)
SELECT 'visits' AS report, '20240315' AS day, cms_id, CAST(NULL AS VARCHAR) AS city,
       count(*) AS value, CAST(NULL AS INTEGER) AS rank
FROM d GROUP BY cms_id
UNION ALL
SELECT 'traffic', '20240315', cms_id, NULL, CAST(sum(traffic) AS BIGINT), NULL FROM d GROUP BY cms_id
UNION ALL
SELECT 'city_top', '20240315', cms_id, city, times, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY times DESC, cms_id) AS INTEGER) AS rank FROM c
) WHERE rank <= 3"""


# Raw lines formatted and joined by tabs, as the clean step reads them.
_RAW_AS_FORMATTED = _RAW_TOKENS_CTE + """,
  raw_formatted AS (
    SELECT file_name, line_no,
           concat_ws(chr(9),
             coalesce(strftime(timezone('Asia/Shanghai', ts), '%Y-%m-%d %H:%M:%S'), '1970-01-01 08:00:00'),
             replace(t[12], '"', ''), t[10], t[1]) AS line
    FROM raw_time
  ),"""

INGEST_RAW_FACTS_CTE_SQL = _facts_cte(_RAW_AS_FORMATTED + classified_sql("raw_formatted"))
INGEST_RAW_ACCESS_LOG_SQL = INGEST_RAW_FACTS_CTE_SQL + "\nSELECT * FROM facts"

# The same over the shipped lines with redelivered copies removed.
_DEDUPED = "(SELECT DISTINCT ON (file_name, line_no) * FROM access_lines)"
STREAM_FACTS_CTE_SQL = INGEST_RAW_FACTS_CTE_SQL.replace("FROM access_lines", f"FROM {_DEDUPED}")
STREAM_INGEST_ACCESS_LOG_SQL = STREAM_FACTS_CTE_SQL + "\nSELECT * FROM facts"

STREAM_CITY_TOP_VIDEOS_SQL = STREAM_FACTS_CTE_SQL + f""",
  c AS (SELECT day, city, cms_id, count(*) AS times FROM facts WHERE {_V} GROUP BY ALL)
SELECT day, city, cms_id, times,
       CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
FROM c QUALIFY times_rank <= 3"""

STREAM_HOURLY_VISITS_SQL = STREAM_FACTS_CTE_SQL + f"""
SELECT substr(time, 1, 13) || ':00:00' AS hour_start, count(*) AS visits FROM facts WHERE {_V} GROUP BY ALL"""

FILTER_DAY_TYPE_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT * FROM facts WHERE day = '20240315' AND {_V}"""

RANK_BY_MEASURE_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM facts WHERE {_V} AND day = '20240315'
GROUP BY ALL ORDER BY traffics DESC, cms_id"""

FIRST_N_ROWS_SQL = STUDENTS_CTE_SQL + """
SELECT * FROM students
ORDER BY name COLLATE "binary" ASC NULLS FIRST, id ASC NULLS FIRST,
         phone COLLATE "binary" ASC NULLS FIRST, email COLLATE "binary" ASC NULLS FIRST
LIMIT 20"""

PARTITIONED_PARQUET_SINK_SQL = ACCESS_FACTS_SQL

TEXT_SINK_SQL = FORMAT_ACCESS_LOG_SQL.replace(
    "SELECT coalesce(strftime", "SELECT regexp_replace(concat_ws(chr(9), coalesce(strftime", 1
).replace(
    "AS time,\n       replace(t[12], '\"', '') AS url, t[10] AS traffic, t[1] AS ip",
    ",\n       replace(t[12], '\"', ''), t[10], t[1]), '\\r$', '') AS value",
)

_FIELDS = "string_split(regexp_replace(line, '\\t+$', ''), chr(9))"

SPLIT_FIELDS_SQL = f"""
SELECT line, CAST(len({_FIELDS}) AS INTEGER) AS n_fields, {_FIELDS}[1] AS time, {_FIELDS}[2] AS url,
       {_FIELDS}[3] AS traffic, {_FIELDS}[4] AS ip
FROM formatted_lines"""

CONCAT_FIELDS_SQL = FORMAT_ACCESS_LOG_SQL.replace(
    "SELECT coalesce(strftime", "SELECT concat_ws(chr(9), coalesce(strftime", 1
).replace(
    "AS time,\n       replace(t[12], '\"', '') AS url, t[10] AS traffic, t[1] AS ip",
    ",\n       replace(t[12], '\"', ''), t[10], t[1]) AS line",
)

STRIP_QUOTES_SQL = """
SELECT DISTINCT string_split(line, ' ')[12] AS raw_url, replace(string_split(line, ' ')[12], '"', '') AS url
FROM access_lines WHERE len(string_split(line, ' ')) >= 12"""

PARSE_INTEGERS_SQL = f"""
SELECT DISTINCT {_FIELDS}[3] AS traffic_text,
       CASE WHEN regexp_full_match({_FIELDS}[3], '[+-]?[0-9]+') THEN TRY_CAST({_FIELDS}[3] AS BIGINT) END AS traffic
FROM formatted_lines WHERE len({_FIELDS}) >= 4"""

DAY_KEY_SQL = f"""
SELECT DISTINCT {_FIELDS}[1] AS time, replace(substr({_FIELDS}[1], 1, 10), '-', '') AS day
FROM formatted_lines WHERE len({_FIELDS}) >= 4 AND length({_FIELDS}[1]) >= 10"""

STATUS_MIX_SQL = f"""WITH {_RAW_TOKENS_CTE},
  d AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
           replace(substr(coalesce(strftime(timezone('Asia/Shanghai', ts), '%Y-%m-%d %H:%M:%S'),
                                   '1970-01-01 08:00:00'), 1, 10), '-', '') AS day,
           CASE WHEN regexp_full_match(t[9], '[1-5][0-9]{{2}}') THEN substr(t[9], 1, 1) || 'xx' ELSE 'other' END
             AS status_class
    FROM raw_time
  ),
  c AS (SELECT day, status_class, count(*) AS lines FROM d GROUP BY ALL)
SELECT day, status_class, lines, CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY day) AS share FROM c"""

FIRST_SEEN_VISITORS_SQL = ACCESS_FACTS_CTE_SQL + """,
  f AS (SELECT ip, min(day) AS day FROM facts WHERE day <> '19700101' GROUP BY ip)
SELECT day, count(*) AS new_visitors FROM f GROUP BY day"""

VIDEO_CITY_REACH_SQL = ACCESS_FACTS_CTE_SQL + f"""
SELECT day, cms_id, count(DISTINCT city) AS cities FROM facts WHERE {_V} GROUP BY ALL"""

# ------------------------------------------------------------ visitors

# Facts whose time is known, with that time, and the number of the visitor's session.
_SESSIONS_CTE_SQL = STREAM_FACTS_CTE_SQL + """,
  timed AS (SELECT *, CAST(time AS TIMESTAMP) AS t FROM facts WHERE day <> '19700101'),
  gaps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE, true) AS begins FROM timed),
  visits AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY ip ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM gaps)"""

VISITOR_SESSIONS_SQL = _SESSIONS_CTE_SQL + f"""
SELECT ip, min(time) AS session_start, max(time) AS session_end,
       date_diff('second', min(t), max(t)) AS duration_s, count(*) AS requests,
       count(DISTINCT cms_id) FILTER (WHERE {_V}) AS videos, CAST(sum(traffic) AS BIGINT) AS traffic
FROM visits GROUP BY ip, session"""

VIDEO_PATHS_SQL = _SESSIONS_CTE_SQL + f""",
  opened AS (SELECT ip, session, cms_id, lead(cms_id) OVER (PARTITION BY ip, session ORDER BY t, cms_id) AS next_id FROM visits WHERE {_V}),
  steps AS (SELECT cms_id, next_id, count(*) AS times FROM opened WHERE next_id IS DISTINCT FROM cms_id GROUP BY ALL)
SELECT cms_id, next_id, times, times / sum(times) OVER (PARTITION BY cms_id) AS share FROM steps"""

VISITOR_RETENTION_SQL = STREAM_FACTS_CTE_SQL + """,
  active AS (SELECT DISTINCT ip, strptime(day, '%Y%m%d') AS d FROM facts WHERE day <> '19700101'),
  cohorts AS (SELECT d, min(d) OVER (PARTITION BY ip) AS first FROM active),
  sizes AS (SELECT first, count(*) AS cohort_size FROM cohorts WHERE d = first GROUP BY ALL)
SELECT strftime(first, '%Y%m%d') AS cohort_day, CAST(date_diff('day', first, d) AS INTEGER) AS days_after,
       count(*) AS visitors, cohort_size, count(*) / cohort_size AS share
FROM cohorts JOIN sizes USING (first) GROUP BY first, d, cohort_size"""

TRENDING_VIDEOS_SQL = STREAM_FACTS_CTE_SQL + f""",
  v AS (SELECT day, strptime(day, '%Y%m%d') AS d, cms_id, count(*) AS visits FROM facts WHERE day <> '19700101' AND {_V} GROUP BY ALL),
  w AS (SELECT a.day, a.d, a.cms_id, a.visits, CAST(coalesce(sum(b.visits), 0) AS BIGINT) AS week_before
        FROM v a LEFT JOIN v b ON a.cms_id = b.cms_id AND b.d < a.d AND b.d >= a.d - INTERVAL 7 DAY GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * visits - week_before DESC, cms_id) AS INTEGER) AS rank,
       cms_id, visits, week_before, (7 * visits - week_before) / 7 AS rise
FROM w WHERE 7 * visits > week_before AND d >= (SELECT min(d) FROM v) + INTERVAL 7 DAY QUALIFY rank <= 10"""

RELATED_VIDEOS_SQL = STREAM_FACTS_CTE_SQL + f""",
  opened AS (SELECT DISTINCT ip, cms_id FROM facts WHERE {_V}),
  sizes AS (SELECT cms_id, count(*) AS n FROM opened GROUP BY ALL),
  pairs AS (SELECT a.cms_id, b.cms_id AS related_id, count(*) AS shared
            FROM opened a JOIN opened b ON a.ip = b.ip AND a.cms_id <> b.cms_id GROUP BY ALL),
  alike AS (SELECT p.cms_id, related_id, shared, shared / (x.n + y.n - shared) AS similarity
            FROM pairs p JOIN sizes x ON x.cms_id = p.cms_id JOIN sizes y ON y.cms_id = related_id)
SELECT cms_id, CAST(row_number() OVER (PARTITION BY cms_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank,
       related_id, shared, similarity
FROM alike QUALIFY rank <= 10"""
