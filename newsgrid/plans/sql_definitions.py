"""Plain-SQL definitions of the jobs whose results can be stated exactly.

Each constant is a complete DuckDB query over the raw tables registered as
views under their own names (``mention_feed``, ``gkg_feed``, ``event_feed``,
``load_log``, ``serving_theme_day``).  They restate each job's rules from
scratch, without sharing code with the Spark implementation, and serve as
an independent check of it.
"""

from __future__ import annotations

# Shared building blocks: cleaning rules written once in SQL.  A stamp or date
# needs a real year (0001 or later) before it is parsed.
CLEANING_RULES = r"""
mf AS (
  SELECT source_file, line, string_split(line, chr(9)) AS f FROM mention_feed WHERE line <> ''
),
gf AS (
  SELECT source_file, line, string_split(line, chr(9)) AS f FROM gkg_feed WHERE line <> ''
),
ef AS (
  SELECT source_file, line, string_split(line, chr(9)) AS f FROM event_feed WHERE line <> ''
),
clean_mentions AS (
  SELECT
    CASE WHEN regexp_matches(nullif(f[1], ''), '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(f[1]) AS BIGINT) END AS GLOBALEVENTID,
    nullif(f[6], '') AS MentionIdentifier,
    CASE WHEN regexp_matches(f[3], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN CAST(try_strptime(f[3], '%Y%m%d%H%M%S') AS DATE) END AS MentionTimeDate,
    nullif(f[5], '') AS MentionSourceName,
    CASE WHEN regexp_matches(f[14], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$')
         THEN try_cast(trim(f[14]) AS DOUBLE) END AS MentionDocTone,
    CASE WHEN regexp_matches(f[3], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS mention_ts
  FROM mf
),
clean_gkg AS (
  SELECT
    nullif(f[5], '') AS DocumentIdentifier,
    CASE WHEN regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN CAST(try_strptime(f[2], '%Y%m%d%H%M%S') AS DATE) END AS DATE,
    nullif(f[4], '') AS SourceCommonName,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(nullif(f[8], ''),
        'TAX_', '', 'g'), 'WB_', '', 'g'), '[0-9]+', ' ', 'g'), '_', ' ', 'g') AS Themes
  FROM gf
),
clean_events_raw AS (
  SELECT
    line,
    CASE WHEN regexp_matches(nullif(f[1], ''), '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(f[1]) AS BIGINT) END AS GLOBALEVENTID,
    CASE WHEN regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{4}$') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS SQLDATE,
    nullif(f[7], '') AS Actor1Name,
    nullif(f[17], '') AS Actor2Name,
    nullif(f[29], '') AS EventRootCode,
    CASE WHEN regexp_matches(f[31], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN try_cast(trim(f[31]) AS DOUBLE) END AS GoldsteinScale,
    CASE WHEN regexp_matches(f[32], '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(f[32]) AS INTEGER) END AS NumMentions,
    CASE WHEN regexp_matches(f[35], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN try_cast(trim(f[35]) AS DOUBLE) END AS AvgTone,
    nullif(f[53], '') AS ActionGeo_FullName,
    CASE WHEN regexp_matches(f[57], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN try_cast(trim(f[57]) AS DOUBLE) END AS ActionGeo_Lat,
    CASE WHEN regexp_matches(f[58], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN try_cast(trim(f[58]) AS DOUBLE) END AS ActionGeo_Long,
    CASE WHEN regexp_matches(f[60], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN try_strptime(f[60], '%Y%m%d%H%M%S') END AS DATEADDED
  FROM ef
),
clean_events AS (
  SELECT GLOBALEVENTID, SQLDATE, Actor1Name, Actor2Name, EventRootCode, GoldsteinScale, NumMentions,
         AvgTone, ActionGeo_FullName, ActionGeo_Lat, ActionGeo_Long
  FROM clean_events_raw
),
latest_events AS (
  SELECT GLOBALEVENTID, SQLDATE, Actor1Name, Actor2Name, EventRootCode, GoldsteinScale, NumMentions,
         AvgTone, ActionGeo_FullName, ActionGeo_Lat, ActionGeo_Long, DATEADDED
  FROM (
    SELECT *, row_number() OVER (PARTITION BY GLOBALEVENTID
                                 ORDER BY DATEADDED DESC NULLS LAST, line DESC) AS rn
    FROM clean_events_raw WHERE GLOBALEVENTID IS NOT NULL
  ) WHERE rn = 1
),
document_themes AS (
  SELECT DocumentIdentifier, DATE, trim(t, ' ') AS Themes
  FROM (SELECT DocumentIdentifier, DATE, unnest(string_split(Themes, ';')) AS t FROM clean_gkg WHERE Themes IS NOT NULL)
  WHERE trim(t, ' ') <> ''
),
theme_counts AS (
  SELECT Themes, count(*) AS count FROM document_themes GROUP BY Themes
),
top_themes AS (
  SELECT Themes, count FROM theme_counts ORDER BY count DESC, Themes ASC LIMIT 200
),
source_counts AS (
  SELECT MentionSourceName, count(*) AS count FROM clean_mentions GROUP BY MentionSourceName
),
top_sources AS (
  SELECT MentionSourceName, count FROM source_counts WHERE MentionSourceName IS NOT NULL
  ORDER BY count DESC, MentionSourceName ASC LIMIT 100
),
fact AS (
  SELECT m.MentionTimeDate, m.MentionSourceName, m.MentionDocTone, trim(t, ' ') AS Themes
  FROM (SELECT m.*, unnest(string_split(g.Themes, ';')) AS t
        FROM clean_mentions m JOIN clean_gkg g ON m.MentionIdentifier = g.DocumentIdentifier
        WHERE m.MentionSourceName IN (SELECT MentionSourceName FROM top_sources)) m
  WHERE trim(t, ' ') <> '' AND trim(t, ' ') IN (SELECT Themes FROM top_themes)
),
theme_daily AS (
  SELECT Themes, MentionTimeDate, count(*) AS count, avg(MentionDocTone) AS AvgTone
  FROM fact GROUP BY Themes, MentionTimeDate
),
event_avg_tone AS (
  SELECT GLOBALEVENTID, avg(MentionDocTone) AS EventAvgTone FROM clean_mentions GROUP BY GLOBALEVENTID
)
"""


def _q(body: str) -> str:
    return "WITH " + CLEANING_RULES.strip() + "\n" + body.strip() + "\n"


CLEAN_MENTIONS_SQL = _q("""
SELECT GLOBALEVENTID, MentionIdentifier, MentionTimeDate, MentionSourceName, MentionDocTone FROM clean_mentions
""")

CLEAN_GKG_SQL = _q("SELECT * FROM clean_gkg")

CLEAN_EVENTS_SQL = _q("SELECT * FROM clean_events")

LATEST_EVENTS_SQL = _q("SELECT * FROM latest_events")

DISTINCT_DOCUMENTS_SQL = _q("""
SELECT DocumentIdentifier, DATE, SourceCommonName, Themes FROM (
  SELECT g.*, row_number() OVER (PARTITION BY DocumentIdentifier ORDER BY stamp DESC NULLS LAST, line DESC) AS rn
  FROM (SELECT gf.line,
               nullif(f[5], '') AS DocumentIdentifier,
               CASE WHEN regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS stamp,
               CASE WHEN regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN CAST(try_strptime(f[2], '%Y%m%d%H%M%S') AS DATE) END AS DATE,
               nullif(f[4], '') AS SourceCommonName,
               regexp_replace(regexp_replace(regexp_replace(regexp_replace(nullif(f[8], ''),
                   'TAX_', '', 'g'), 'WB_', '', 'g'), '[0-9]+', ' ', 'g'), '_', ' ', 'g') AS Themes
        FROM gf) g
  WHERE DocumentIdentifier IS NOT NULL
) WHERE rn = 1
""")

DEDUP_MENTIONS_SQL = _q("""
SELECT DISTINCT GLOBALEVENTID, MentionIdentifier, MentionTimeDate, MentionSourceName, MentionDocTone FROM clean_mentions
""")

DOCUMENT_THEMES_SQL = _q("SELECT DocumentIdentifier, Themes FROM document_themes")

THEME_COUNTS_SQL = _q("SELECT * FROM theme_counts")

TOP_THEMES_SQL = _q("SELECT * FROM top_themes")

SOURCE_COUNTS_SQL = _q("SELECT * FROM source_counts")

TOP_SOURCES_SQL = _q("SELECT * FROM top_sources")

MENTION_THEME_FACT_SQL = _q("SELECT MentionTimeDate, MentionSourceName, MentionDocTone, Themes FROM fact")

THEME_DAILY_TONE_SQL = _q("SELECT * FROM theme_daily")

THEME_SOURCE_DAILY_TONE_SQL = _q("""
SELECT Themes, MentionTimeDate, MentionSourceName, count(*) AS count, avg(MentionDocTone) AS AvgTone
FROM fact GROUP BY Themes, MentionTimeDate, MentionSourceName
""")

EVENT_AVG_TONE_SQL = _q("SELECT * FROM event_avg_tone")

TOP_EVENTS_SQL = _q("""
SELECT e.*, t.EventAvgTone
FROM clean_events e JOIN event_avg_tone t ON e.GLOBALEVENTID = t.GLOBALEVENTID
ORDER BY e.NumMentions DESC NULLS LAST, e.GLOBALEVENTID ASC LIMIT 1000
""")

THEME_FIRST_SEEN_SQL = _q("""
SELECT Themes, min(DATE) AS first_day, max(DATE) AS last_day, count(DISTINCT DocumentIdentifier) AS documents
FROM document_themes GROUP BY Themes
""")

THEME_MONTHLY_TOP_SQL = _q("""
SELECT month, rank, Themes, count FROM (
  SELECT month, Themes, count,
         CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, Themes ASC) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', DATE) AS DATE) AS month, Themes, count(*) AS count
        FROM document_themes WHERE DATE IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 20
""")

THEME_COOCCURRENCE_SQL = _q("""
, sets AS (
  SELECT DISTINCT rid, Themes FROM (
    SELECT rid, trim(t, ' ') AS Themes FROM (
      SELECT row_number() OVER () AS rid, unnest(string_split(Themes, ';')) AS t FROM clean_gkg WHERE Themes IS NOT NULL))
  WHERE Themes <> '' AND Themes IN (SELECT Themes FROM top_themes)
)
SELECT a.Themes AS theme_a, b.Themes AS theme_b, count(*) AS documents
FROM sets a JOIN sets b ON a.rid = b.rid AND a.Themes < b.Themes
GROUP BY 1, 2
""")

SOURCE_DAILY_VOLUME_SQL = _q("""
SELECT MentionSourceName, MentionTimeDate, count(*) AS mentions, count(DISTINCT GLOBALEVENTID) AS events,
       avg(MentionDocTone) AS AvgTone
FROM clean_mentions WHERE MentionSourceName IS NOT NULL AND MentionTimeDate IS NOT NULL
GROUP BY 1, 2
""")

THEME_DAILY_RANK_SQL = _q("""
SELECT MentionTimeDate, rank, Themes, count FROM (
  SELECT MentionTimeDate, Themes, count,
         CAST(row_number() OVER (PARTITION BY MentionTimeDate ORDER BY count DESC, Themes ASC) AS INTEGER) AS rank
  FROM theme_daily WHERE MentionTimeDate IS NOT NULL
) WHERE rank <= 10
""")

THEME_TONE_ROLLING_7D_SQL = _q("""
, days AS (SELECT DISTINCT Themes, MentionTimeDate FROM fact WHERE MentionTimeDate IS NOT NULL)
SELECT d.Themes, d.MentionTimeDate, count(*) AS mentions7, avg(f.MentionDocTone) AS AvgTone7
FROM days d JOIN fact f ON f.Themes = d.Themes
 AND f.MentionTimeDate BETWEEN d.MentionTimeDate - INTERVAL 6 DAY AND d.MentionTimeDate
GROUP BY 1, 2
""")

THEME_TONE_DAY_CHANGE_SQL = _q("""
SELECT Themes, MentionTimeDate, AvgTone,
       lag(MentionTimeDate) OVER w AS prev_day,
       lag(AvgTone) OVER w AS prev_AvgTone,
       AvgTone - lag(AvgTone) OVER w AS change
FROM theme_daily WHERE MentionTimeDate IS NOT NULL
WINDOW w AS (PARTITION BY Themes ORDER BY MentionTimeDate)
""")

TONE_ANOMALY_DAYS_SQL = _q("""
, d AS (SELECT * FROM theme_daily WHERE MentionTimeDate IS NOT NULL AND AvgTone IS NOT NULL),
b AS (
  SELECT x.Themes, x.MentionTimeDate, x.AvgTone, count(y.AvgTone) AS n,
         avg(y.AvgTone) AS baseline_mean, stddev_samp(y.AvgTone) AS baseline_sd
  FROM d x JOIN d y ON x.Themes = y.Themes
   AND y.MentionTimeDate BETWEEN x.MentionTimeDate - INTERVAL 28 DAY AND x.MentionTimeDate - INTERVAL 1 DAY
  GROUP BY 1, 2, 3
)
SELECT Themes, MentionTimeDate, AvgTone, baseline_mean, baseline_sd,
       (AvgTone - baseline_mean) / baseline_sd AS z
FROM b WHERE n >= 7 AND baseline_sd > 0 AND abs((AvgTone - baseline_mean) / baseline_sd) >= 3
""")

SOURCE_THEME_SHARE_SQL = _q("""
SELECT MentionSourceName, Themes, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY MentionSourceName) AS share
FROM fact GROUP BY 1, 2
""")

THEME_WEEKDAY_PIVOT_SQL = _q("""
SELECT Themes,
  count(*) FILTER (WHERE isodow(MentionTimeDate) = 1) AS mon,
  count(*) FILTER (WHERE isodow(MentionTimeDate) = 2) AS tue,
  count(*) FILTER (WHERE isodow(MentionTimeDate) = 3) AS wed,
  count(*) FILTER (WHERE isodow(MentionTimeDate) = 4) AS thu,
  count(*) FILTER (WHERE isodow(MentionTimeDate) = 5) AS fri,
  count(*) FILTER (WHERE isodow(MentionTimeDate) = 6) AS sat,
  count(*) FILTER (WHERE isodow(MentionTimeDate) = 7) AS sun
FROM fact WHERE MentionTimeDate IS NOT NULL GROUP BY Themes
""")

TONE_ROLLUP_SQL = _q("""
SELECT Themes, MentionSourceName, 0 AS level, count(*) AS count, avg(MentionDocTone) AS AvgTone FROM fact GROUP BY 1, 2
UNION ALL
SELECT Themes, NULL, 1, count(*), avg(MentionDocTone) FROM fact GROUP BY 1
UNION ALL
SELECT NULL, NULL, 2, count(*), avg(MentionDocTone) FROM fact
""")

SOURCE_TONE_BIAS_SQL = _q("""
, p AS (SELECT MentionSourceName, Themes, count(*) AS count, avg(MentionDocTone) AS AvgTone FROM fact GROUP BY 1, 2),
t AS (SELECT Themes, avg(MentionDocTone) AS theme_AvgTone FROM fact GROUP BY 1)
SELECT p.MentionSourceName, p.Themes, p.count, p.AvgTone, t.theme_AvgTone, p.AvgTone - t.theme_AvgTone AS bias
FROM p JOIN t USING (Themes) WHERE p.AvgTone IS NOT NULL
""")

THEME_MOMENTUM_SQL = _q("""
, d AS (SELECT * FROM fact WHERE MentionTimeDate IS NOT NULL),
mx AS (SELECT max(MentionTimeDate) AS D FROM d),
c AS (
  SELECT Themes,
         count(*) FILTER (WHERE MentionTimeDate BETWEEN D - INTERVAL 6 DAY AND D) AS recent,
         count(*) FILTER (WHERE MentionTimeDate BETWEEN D - INTERVAL 34 DAY AND D - INTERVAL 7 DAY) AS base
  FROM d, mx GROUP BY Themes
)
SELECT Themes, recent, base, recent * 4 / base AS momentum
FROM c WHERE base >= 1 ORDER BY momentum DESC, Themes ASC LIMIT 50
""")

THEME_TONE_TREND_SQL = _q("""
SELECT Themes, CAST(date_trunc('week', MentionTimeDate) AS DATE) AS period, MentionSourceName,
       count(*) AS count, avg(MentionDocTone) AS AvgTone
FROM fact WHERE MentionTimeDate IS NOT NULL GROUP BY 1, 2, 3
""")

TONE_DISTRIBUTION_SQL = _q("""
SELECT Themes, CAST(floor(MentionDocTone) AS DOUBLE) AS bin_start, count(*) AS count
FROM fact WHERE MentionDocTone IS NOT NULL GROUP BY 1, 2
""")

EVENT_FIRST_REPORT_SQL = _q("""
SELECT GLOBALEVENTID, min(mention_ts) AS first_time,
       min(MentionSourceName) FILTER (WHERE mention_ts = mts) AS first_source,
       count(DISTINCT MentionSourceName) AS sources
FROM (SELECT *, min(mention_ts) OVER (PARTITION BY GLOBALEVENTID) AS mts FROM clean_mentions
      WHERE GLOBALEVENTID IS NOT NULL AND mention_ts IS NOT NULL AND MentionSourceName IS NOT NULL)
GROUP BY GLOBALEVENTID
""")

MENTION_LAG_DAILY_SQL = _q("""
SELECT CAST(m AS DATE) AS MentionTimeDate, count(*) AS mentions,
       avg(epoch(m) - epoch(e)) / 3600.0 AS avg_lag_hours, max(epoch(m) - epoch(e)) / 3600.0 AS max_lag_hours
FROM (SELECT CASE WHEN regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS e,
             CASE WHEN regexp_matches(f[3], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS m
      FROM mf)
WHERE e IS NOT NULL AND m IS NOT NULL GROUP BY 1
""")

ACTOR_PAIR_TONE_SQL = _q("""
SELECT Actor1Name, Actor2Name, count(*) AS events, avg(GoldsteinScale) AS avg_goldstein, avg(AvgTone) AS avg_tone
FROM latest_events WHERE Actor1Name IS NOT NULL AND Actor2Name IS NOT NULL GROUP BY 1, 2
""")

EVENT_ROOT_DAILY_SQL = _q("""
SELECT SQLDATE, EventRootCode, count(*) AS events, avg(GoldsteinScale) AS avg_goldstein,
       CAST(sum(NumMentions) AS BIGINT) AS mentions
FROM latest_events WHERE SQLDATE IS NOT NULL AND EventRootCode IS NOT NULL GROUP BY 1, 2
""")

GOLDSTEIN_TONE_CORRELATION_SQL = _q("""
SELECT EventRootCode, count(*) AS events,
       CASE WHEN count(*) >= 2 AND min(GoldsteinScale) < max(GoldsteinScale) AND min(AvgTone) < max(AvgTone)
            THEN corr(GoldsteinScale, AvgTone) END AS correlation
FROM latest_events
WHERE EventRootCode IS NOT NULL AND GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL
GROUP BY 1
""")

PLACE_TONE_SQL = _q("""
SELECT CASE WHEN strpos(ActionGeo_FullName, ', ') > 0
            THEN regexp_extract(ActionGeo_FullName, '.*, (.*)$', 1) ELSE ActionGeo_FullName END AS country,
       count(*) AS events, avg(AvgTone) AS avg_tone
FROM latest_events WHERE ActionGeo_FullName IS NOT NULL GROUP BY 1
""")

EVENT_SOURCE_REACH_SQL = _q("""
SELECT GLOBALEVENTID, count(*) AS mentions, count(DISTINCT MentionSourceName) AS sources,
       count(DISTINCT MentionIdentifier) AS documents, min(MentionTimeDate) AS first_day, max(MentionTimeDate) AS last_day
FROM clean_mentions WHERE GLOBALEVENTID IS NOT NULL GROUP BY 1
""")

EVENT_TONE_CONSISTENCY_SQL = _q("""
SELECT e.GLOBALEVENTID, e.AvgTone, t.EventAvgTone, t.EventAvgTone - e.AvgTone AS diff
FROM latest_events e JOIN event_avg_tone t ON e.GLOBALEVENTID = t.GLOBALEVENTID
WHERE e.AvgTone IS NOT NULL AND t.EventAvgTone IS NOT NULL
""")

EVENT_MENTION_COUNTS_SQL = _q("""
SELECT e.GLOBALEVENTID, e.NumMentions, coalesce(d.n, 0) AS delivered, e.NumMentions - coalesce(d.n, 0) AS gap
FROM latest_events e LEFT JOIN (SELECT GLOBALEVENTID, count(*) AS n FROM clean_mentions GROUP BY 1) d
  ON e.GLOBALEVENTID = d.GLOBALEVENTID
""")

EVENT_MAP_CELLS_SQL = _q("""
SELECT floor(e.ActionGeo_Lat / 10) * 10 AS lat_start, floor(e.ActionGeo_Long / 10) * 10 AS long_start,
       count(*) AS events, CAST(sum(e.NumMentions) AS BIGINT) AS mentions, avg(t.EventAvgTone) AS AvgTone
FROM clean_events e JOIN event_avg_tone t ON e.GLOBALEVENTID = t.GLOBALEVENTID
WHERE e.ActionGeo_Lat IS NOT NULL AND e.ActionGeo_Long IS NOT NULL
GROUP BY 1, 2
""")

ORPHAN_MENTIONS_SQL = _q("""
SELECT * FROM (
  SELECT GLOBALEVENTID, MentionIdentifier, MentionTimeDate, MentionSourceName, MentionDocTone,
         NOT EXISTS (SELECT 1 FROM clean_gkg g WHERE g.DocumentIdentifier = m.MentionIdentifier) AS no_document,
         NOT EXISTS (SELECT 1 FROM clean_events e WHERE e.GLOBALEVENTID = m.GLOBALEVENTID) AS no_event
  FROM clean_mentions m
) WHERE no_document OR no_event
""")

FEED_QUALITY_SQL = _q("""
, m AS (
  SELECT 'mentions' AS feed, c.col AS column, count(*) AS rows,
         count(*) FILTER (WHERE nullif(c.v, '') IS NULL) AS missing,
         count(*) FILTER (WHERE nullif(c.v, '') IS NOT NULL AND c.bad) AS malformed
  FROM (SELECT unnest([
          {'col': 'GLOBALEVENTID', 'v': f[1], 'bad': NOT coalesce(regexp_matches(f[1], '^ *[+-]?[0-9]+ *$') AND try_cast(trim(f[1]) AS BIGINT) IS NOT NULL, false)},
          {'col': 'MentionIdentifier', 'v': f[6], 'bad': false},
          {'col': 'MentionTimeDate', 'v': f[3], 'bad': NOT coalesce(regexp_matches(f[3], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') AND try_strptime(f[3], '%Y%m%d%H%M%S') IS NOT NULL, false)},
          {'col': 'MentionSourceName', 'v': f[5], 'bad': false},
          {'col': 'MentionDocTone', 'v': f[14], 'bad': NOT coalesce(regexp_matches(f[14], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'), false)}
        ]) AS c FROM mf)
  GROUP BY c.col
),
g AS (
  SELECT 'gkg' AS feed, c.col AS column, count(*) AS rows,
         count(*) FILTER (WHERE nullif(c.v, '') IS NULL) AS missing,
         count(*) FILTER (WHERE nullif(c.v, '') IS NOT NULL AND c.bad) AS malformed
  FROM (SELECT unnest([
          {'col': 'DocumentIdentifier', 'v': f[5], 'bad': false},
          {'col': 'DATE', 'v': f[2], 'bad': NOT coalesce(regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') AND try_strptime(f[2], '%Y%m%d%H%M%S') IS NOT NULL, false)},
          {'col': 'SourceCommonName', 'v': f[4], 'bad': false},
          {'col': 'Themes', 'v': f[8], 'bad': false}
        ]) AS c FROM gf)
  GROUP BY c.col
),
e AS (
  SELECT 'events' AS feed, c.col AS column, count(*) AS rows,
         count(*) FILTER (WHERE nullif(c.v, '') IS NULL) AS missing,
         count(*) FILTER (WHERE nullif(c.v, '') IS NOT NULL AND c.bad) AS malformed
  FROM (SELECT unnest([
          {'col': 'GLOBALEVENTID', 'v': f[1], 'bad': NOT coalesce(regexp_matches(f[1], '^ *[+-]?[0-9]+ *$') AND try_cast(trim(f[1]) AS BIGINT) IS NOT NULL, false)},
          {'col': 'SQLDATE', 'v': f[2], 'bad': NOT coalesce(regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{4}$') AND try_strptime(f[2], '%Y%m%d') IS NOT NULL, false)},
          {'col': 'Actor1Name', 'v': f[7], 'bad': false},
          {'col': 'Actor2Name', 'v': f[17], 'bad': false},
          {'col': 'EventRootCode', 'v': f[29], 'bad': false},
          {'col': 'GoldsteinScale', 'v': f[31], 'bad': NOT coalesce(regexp_matches(f[31], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'), false)},
          {'col': 'NumMentions', 'v': f[32], 'bad': NOT coalesce(regexp_matches(f[32], '^ *[+-]?[0-9]+ *$') AND try_cast(trim(f[32]) AS INTEGER) IS NOT NULL, false)},
          {'col': 'AvgTone', 'v': f[35], 'bad': NOT coalesce(regexp_matches(f[35], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'), false)},
          {'col': 'ActionGeo_FullName', 'v': f[53], 'bad': false},
          {'col': 'ActionGeo_Lat', 'v': f[57], 'bad': NOT coalesce(regexp_matches(f[57], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'), false)},
          {'col': 'ActionGeo_Long', 'v': f[58], 'bad': NOT coalesce(regexp_matches(f[58], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'), false)}
        ]) AS c FROM ef)
  GROUP BY c.col
)
SELECT * FROM m UNION ALL SELECT * FROM g UNION ALL SELECT * FROM e
""")

QUARANTINE_LINES_SQL = _q("""
, allf AS (
  SELECT 'mentions' AS feed, source_file, line, 15 AS width, true AS numeric_key, 1 AS key_pos FROM mention_feed
  UNION ALL SELECT 'gkg', source_file, line, 26, false, 5 FROM gkg_feed
  UNION ALL SELECT 'events', source_file, line, 61, true, 1 FROM event_feed
),
r AS (
  SELECT feed, source_file, line,
    CASE WHEN line = '' THEN 'empty'
         WHEN len(string_split(line, chr(9))) <> width THEN 'field_count'
         WHEN nullif(string_split(line, chr(9))[key_pos], '') IS NULL THEN 'bad_key'
         WHEN numeric_key AND NOT coalesce(regexp_matches(string_split(line, chr(9))[key_pos], '^ *[+-]?[0-9]+ *$')
              AND try_cast(trim(string_split(line, chr(9))[key_pos]) AS BIGINT) IS NOT NULL, false) THEN 'bad_key'
    END AS reason
  FROM allf
)
SELECT * FROM r WHERE reason IS NOT NULL
""")

_LINES_PER_FILE = """
, per_file AS (
  SELECT 'mentions' AS feed, source_file, count(*) FILTER (WHERE line <> '') AS lines FROM mention_feed GROUP BY 2
  UNION ALL SELECT 'gkg', source_file, count(*) FILTER (WHERE line <> '') FROM gkg_feed GROUP BY 2
  UNION ALL SELECT 'events', source_file, count(*) FILTER (WHERE line <> '') FROM event_feed GROUP BY 2
)
"""

LOAD_LOG_RECONCILE_SQL = _q(_LINES_PER_FILE + """
, last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, source_file ORDER BY finished_at DESC, attempt_id DESC) AS rn
    FROM load_log WHERE finished_at IS NOT NULL) WHERE rn = 1
)
SELECT l.feed, l.source_file, l.line_count AS logged, coalesce(p.lines, 0) AS actual, l.attempt_id
FROM last l LEFT JOIN per_file p ON p.feed = l.feed AND p.source_file = l.source_file
WHERE l.line_count IS NULL OR l.line_count <> coalesce(p.lines, 0)
""")

DAILY_COVERAGE_SQL = _q("""
, allf AS (
  SELECT 'mentions' AS feed, source_file, line FROM mention_feed
  UNION ALL SELECT 'gkg', source_file, line FROM gkg_feed
  UNION ALL SELECT 'events', source_file, line FROM event_feed
)
SELECT CAST(try_strptime(substr(source_file, 1, 8), '%Y%m%d') AS DATE) AS day,
       count(*) FILTER (WHERE feed = 'mentions' AND line <> '') AS mention_lines,
       count(*) FILTER (WHERE feed = 'gkg' AND line <> '') AS gkg_lines,
       count(*) FILTER (WHERE feed = 'events' AND line <> '') AS event_lines
FROM allf WHERE try_strptime(substr(source_file, 1, 8), '%Y%m%d') IS NOT NULL GROUP BY 1
""")

RESUME_INGEST_SQL = _q(_LINES_PER_FILE + """
SELECT p.feed, p.source_file, p.lines FROM per_file p
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.feed = p.feed AND l.source_file = p.source_file
                  AND l.finished_at IS NOT NULL)
""")

SERVING_CONFORM_SQL = _q("""
SELECT Themes, CAST(MentionTimeDate AS TIMESTAMP) AS MentionTimeDate, try_cast(count AS INTEGER) AS count,
       try_cast(AvgTone AS DECIMAL(9, 6)) AS AvgTone
FROM theme_daily
""")

SERVING_VIOLATIONS_SQL = _q("""
, c AS (SELECT Themes, MentionTimeDate, try_cast(count AS INTEGER) AS cnt,
               try_cast(AvgTone AS DECIMAL(9, 6)) AS tone, AvgTone FROM theme_daily)
SELECT 'themes_null' AS rule, count(*) FILTER (WHERE Themes IS NULL) AS violations FROM c
UNION ALL SELECT 'themes_too_long', count(*) FILTER (WHERE length(Themes) > 45) FROM c
UNION ALL SELECT 'count_invalid', count(*) FILTER (WHERE cnt IS NULL) FROM c
UNION ALL SELECT 'tone_invalid', count(*) FILTER (WHERE tone IS NULL AND AvgTone IS NOT NULL) FROM c
UNION ALL SELECT 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
          FROM (SELECT count(*) AS n FROM c GROUP BY Themes, MentionTimeDate)
""")

SERVING_TABLE_AUDIT_SQL = """
SELECT 'themes_null' AS rule, count(*) FILTER (WHERE Themes IS NULL) AS violations FROM serving_theme_day
UNION ALL SELECT 'themes_too_long', count(*) FILTER (WHERE length(Themes) > 45) FROM serving_theme_day
UNION ALL SELECT 'count_invalid', count(*) FILTER (WHERE count IS NULL OR count < 0) FROM serving_theme_day
UNION ALL SELECT 'exact_repeat', coalesce(sum(n - 1), 0)
          FROM (SELECT count(*) AS n FROM serving_theme_day GROUP BY Themes, MentionTimeDate, count, AvgTone, loaded_at)
UNION ALL SELECT 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
          FROM (SELECT count(*) AS n FROM serving_theme_day GROUP BY Themes, MentionTimeDate)
"""

SERVING_UPSERT_THEME_DAY_SQL = _q("""
, n AS (SELECT Themes, CAST(MentionTimeDate AS TIMESTAMP) AS MentionTimeDate, try_cast(count AS INTEGER) AS count,
               try_cast(AvgTone AS DECIMAL(9, 6)) AS AvgTone FROM theme_daily),
s AS (
  SELECT Themes, MentionTimeDate, count, AvgTone FROM (
    SELECT Themes, CAST(timezone('UTC', MentionTimeDate) AS TIMESTAMP) AS MentionTimeDate, count, AvgTone,
           row_number() OVER (PARTITION BY Themes, timezone('UTC', MentionTimeDate)
                              ORDER BY loaded_at DESC NULLS LAST, count DESC NULLS LAST, AvgTone DESC NULLS LAST) AS rn
    FROM serving_theme_day) WHERE rn = 1
)
SELECT Themes, MentionTimeDate, count, AvgTone, 'new' AS origin FROM n
UNION ALL
SELECT Themes, MentionTimeDate, count, AvgTone, 'stored' FROM s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.Themes IS NOT DISTINCT FROM s.Themes
                  AND n.MentionTimeDate IS NOT DISTINCT FROM s.MentionTimeDate)
""")

END_TO_END_RUN_SQL = _q("""
SELECT 'clean_mentions' AS name, count(*) AS rows FROM clean_mentions
UNION ALL SELECT 'clean_gkg', count(*) FROM clean_gkg
UNION ALL SELECT 'clean_events', count(*) FROM clean_events
UNION ALL SELECT 'top_themes', count(*) FROM top_themes
UNION ALL SELECT 'top_sources', count(*) FROM top_sources
UNION ALL SELECT 'theme_daily_tone', count(*) FROM theme_daily
UNION ALL SELECT 'theme_source_daily_tone', count(*) FROM (SELECT DISTINCT Themes, MentionTimeDate, MentionSourceName FROM fact)
UNION ALL SELECT 'top_events', count(*) FROM (SELECT * FROM clean_events e JOIN event_avg_tone t
          ON e.GLOBALEVENTID = t.GLOBALEVENTID LIMIT 1000)
""")

EVENT_TONE_IMPACT_SQL = _q("""
, places AS (
  SELECT GLOBALEVENTID, SQLDATE, string_split(ActionGeo_FullName, ', ')[-1] AS country
  FROM latest_events WHERE ActionGeo_FullName IS NOT NULL
),
top_ids AS (
  SELECT DISTINCT GLOBALEVENTID FROM (
    SELECT e.GLOBALEVENTID FROM clean_events e JOIN event_avg_tone t ON e.GLOBALEVENTID = t.GLOBALEVENTID
    ORDER BY e.NumMentions DESC NULLS LAST, e.GLOBALEVENTID ASC LIMIT 1000)
),
news AS (
  SELECT m.GLOBALEVENTID, p.country, m.MentionTimeDate AS day, m.MentionDocTone AS tone
  FROM clean_mentions m JOIN places p USING (GLOBALEVENTID) WHERE m.MentionDocTone IS NOT NULL
),
sides AS (
  SELECT p.GLOBALEVENTID, p.SQLDATE, p.country,
         count(*) FILTER (n.day < p.SQLDATE) AS mentions_before, avg(n.tone) FILTER (n.day < p.SQLDATE) AS tone_before,
         count(*) FILTER (n.day >= p.SQLDATE) AS mentions_after, avg(n.tone) FILTER (n.day >= p.SQLDATE) AS tone_after
  FROM places p JOIN top_ids USING (GLOBALEVENTID)
  LEFT JOIN news n ON n.country = p.country AND n.GLOBALEVENTID <> p.GLOBALEVENTID
                  AND n.day BETWEEN p.SQLDATE - 7 AND p.SQLDATE + 6
  WHERE p.SQLDATE IS NOT NULL GROUP BY ALL
)
SELECT *, tone_after - tone_before AS change FROM sides
""")

ORGANIZATION_WEEKLY_BRIEF_SQL = _q("""
, versions AS (
  SELECT f, line, CASE WHEN regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$')
                       THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS stamp
  FROM gf WHERE nullif(f[5], '') IS NOT NULL
),
docs AS (
  SELECT row_number() OVER () AS id, CAST(date_trunc('week', stamp) AS DATE) AS week, f[14] AS orgs,
         CASE WHEN regexp_matches(string_split(f[16], ',')[1], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN try_cast(trim(string_split(f[16], ',')[1]) AS DOUBLE) END AS tone,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(f[8],
             'TAX_', '', 'g'), 'WB_', '', 'g'), '[0-9]+', ' ', 'g'), '_', ' ', 'g') AS themes
  FROM (SELECT *, row_number() OVER (PARTITION BY f[5] ORDER BY stamp DESC NULLS LAST, line DESC) AS rn FROM versions)
  WHERE rn = 1 AND stamp IS NOT NULL
),
orgs AS (
  SELECT DISTINCT id, week, tone, trim(o, ' ') AS organization
  FROM (SELECT id, week, tone, unnest(string_split(orgs, ';')) AS o FROM docs) WHERE trim(o, ' ') <> ''
),
doc_themes AS (
  SELECT DISTINCT id, trim(t, ' ') AS theme
  FROM (SELECT id, unnest(string_split(themes, ';')) AS t FROM docs) WHERE trim(t, ' ') <> ''
),
weeks AS (SELECT organization, week, count(*) AS documents, avg(tone) AS AvgTone FROM orgs GROUP BY 1, 2),
first_themes AS (
  SELECT organization, week, theme AS top_theme FROM (
    SELECT organization, week, theme,
           row_number() OVER (PARTITION BY organization, week ORDER BY count(*) DESC, theme) AS rn
    FROM orgs JOIN doc_themes USING (id) GROUP BY 1, 2, 3) WHERE rn = 1
)
SELECT w.organization, w.week, w.documents, w.AvgTone, w.AvgTone - p.AvgTone AS change, l.top_theme
FROM weeks w
LEFT JOIN weeks p ON p.organization = w.organization AND p.week = w.week - 7
LEFT JOIN first_themes l ON l.organization = w.organization AND l.week = w.week
""")

_TIMED = """
, timed AS (SELECT * FROM clean_mentions WHERE mention_ts IS NOT NULL)
"""

STREAM_CLEAN_MENTIONS_SQL = CLEAN_MENTIONS_SQL

STREAM_DEDUP_LINES_SQL = _q("""
, u AS (SELECT DISTINCT line FROM mention_feed WHERE line <> ''),
uf AS (SELECT string_split(line, chr(9)) AS f FROM u)
SELECT
  CASE WHEN regexp_matches(nullif(f[1], ''), '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(f[1]) AS BIGINT) END AS GLOBALEVENTID,
  nullif(f[6], '') AS MentionIdentifier,
  CASE WHEN regexp_matches(f[3], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN CAST(try_strptime(f[3], '%Y%m%d%H%M%S') AS DATE) END AS MentionTimeDate,
  nullif(f[5], '') AS MentionSourceName,
  CASE WHEN regexp_matches(f[14], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$')
       THEN try_cast(trim(f[14]) AS DOUBLE) END AS MentionDocTone
FROM uf
""")

STREAM_LATE_MENTIONS_SQL = _q("""
, t AS (
  SELECT mf.source_file,
    CASE WHEN regexp_matches(nullif(f[1], ''), '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(f[1]) AS BIGINT) END AS GLOBALEVENTID,
    CASE WHEN regexp_matches(f[3], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS mention_time,
    CASE WHEN regexp_matches(substr(mf.source_file, 1, 14), '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$')
         THEN try_strptime(substr(mf.source_file, 1, 14), '%Y%m%d%H%M%S') END AS arrival
  FROM mf
)
SELECT source_file, GLOBALEVENTID, mention_time, CAST(epoch(arrival) - epoch(mention_time) AS BIGINT) AS lateness_seconds
FROM t WHERE mention_time IS NOT NULL AND epoch(arrival) - epoch(mention_time) > 3600
""")

STREAM_SOURCE_WINDOWS_SQL = _q(_TIMED + """
SELECT MentionSourceName, time_bucket(INTERVAL 15 MINUTE, mention_ts) AS window_start,
       count(*) AS mentions, avg(MentionDocTone) AS AvgTone
FROM timed WHERE MentionSourceName IS NOT NULL GROUP BY 1, 2
""")

STREAM_SOURCE_SLIDING_HOUR_SQL = _q(_TIMED + """
SELECT MentionSourceName, time_bucket(INTERVAL 15 MINUTE, mention_ts) - INTERVAL (o * 15) MINUTE AS window_start,
       count(*) AS mentions
FROM timed, (SELECT unnest([0, 1, 2, 3]) AS o)
WHERE MentionSourceName IS NOT NULL GROUP BY 1, 2
""")

STREAM_EVENT_BURSTS_SQL = _q(_TIMED + """
, s AS (
  SELECT GLOBALEVENTID, mention_ts,
         CASE WHEN lag(mention_ts) OVER w IS NULL OR epoch(mention_ts) - epoch(lag(mention_ts) OVER w) >= 7200
              THEN 1 ELSE 0 END AS new_session
  FROM timed WHERE GLOBALEVENTID IS NOT NULL
  WINDOW w AS (PARTITION BY GLOBALEVENTID ORDER BY mention_ts)
),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY GLOBALEVENTID ORDER BY mention_ts, new_session DESC
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT GLOBALEVENTID, min(mention_ts) AS session_start, max(mention_ts) + INTERVAL 2 HOUR AS session_end,
       count(*) AS mentions
FROM n GROUP BY GLOBALEVENTID, sid
""")

STREAM_THEME_TONE_WINDOWS_SQL = _q("""
, tf AS (
  SELECT m.mention_ts, m.MentionDocTone, trim(t, ' ') AS Themes
  FROM (SELECT m.*, unnest(string_split(g.Themes, ';')) AS t
        FROM clean_mentions m JOIN clean_gkg g ON m.MentionIdentifier = g.DocumentIdentifier
        WHERE m.mention_ts IS NOT NULL AND m.MentionSourceName IN (SELECT MentionSourceName FROM top_sources)) m
  WHERE trim(t, ' ') <> '' AND trim(t, ' ') IN (SELECT Themes FROM top_themes)
)
SELECT Themes, date_trunc('hour', mention_ts) AS window_start, count(*) AS count, avg(MentionDocTone) AS AvgTone
FROM tf GROUP BY 1, 2
""")

STREAM_TOP_SOURCES_SQL = TOP_SOURCES_SQL


SPLIT_NAMED_COLUMNS_SQL = _q("""
SELECT nullif(f[1], '') AS GLOBALEVENTID,
       nullif(f[2], '') AS EventTimeDate,
       nullif(f[3], '') AS MentionTimeDate,
       nullif(f[4], '') AS MentionType,
       nullif(f[5], '') AS MentionSourceName,
       nullif(f[6], '') AS MentionIdentifier,
       nullif(f[7], '') AS SentenceID,
       nullif(f[8], '') AS Actor1CharOffset,
       nullif(f[9], '') AS Actor2CharOffset,
       nullif(f[10], '') AS ActionCharOffset,
       nullif(f[11], '') AS InRawText,
       nullif(f[12], '') AS Confidence,
       nullif(f[13], '') AS MentionDocLen,
       nullif(f[14], '') AS MentionDocTone,
       nullif(f[15], '') AS MentionDocTranslationInfo
FROM mf
""")

PROJECT_COLUMNS_SQL = _q("""
SELECT nullif(f[1], '') AS GLOBALEVENTID, nullif(f[6], '') AS MentionIdentifier, nullif(f[3], '') AS MentionTimeDate,
       nullif(f[5], '') AS MentionSourceName, nullif(f[14], '') AS MentionDocTone
FROM mf
""")

EXPLODE_THEMES_SQL = _q("""
SELECT DocumentIdentifier, unnest(string_split(Themes, ';')) AS Themes FROM clean_gkg WHERE Themes IS NOT NULL
""")

FILTER_NONBLANK_SQL = DOCUMENT_THEMES_SQL

JOIN_MENTION_DOCUMENT_SQL = _q("""
SELECT m.MentionIdentifier, m.GLOBALEVENTID, m.MentionTimeDate, m.MentionSourceName, m.MentionDocTone,
       g.DocumentIdentifier, g.Themes
FROM clean_mentions m JOIN clean_gkg g ON m.MentionIdentifier = g.DocumentIdentifier
""")

JOIN_EVENT_TONE_SQL = _q("""
SELECT e.*, t.EventAvgTone FROM clean_events e JOIN event_avg_tone t ON e.GLOBALEVENTID = t.GLOBALEVENTID
""")

SEMI_JOIN_TOP_THEMES_SQL = _q("""
SELECT Themes, DocumentIdentifier FROM document_themes WHERE Themes IN (SELECT Themes FROM top_themes)
""")

SEMI_JOIN_TOP_SOURCES_SQL = _q("""
SELECT MentionSourceName, GLOBALEVENTID, MentionIdentifier, MentionTimeDate, MentionDocTone
FROM clean_mentions WHERE MentionSourceName IN (SELECT MentionSourceName FROM top_sources)
""")

STRING_SPLIT_SQL = "SELECT string_split(line, chr(9)) AS fields FROM mention_feed"

ARRAY_GET_SQL = _q("SELECT nullif(f[6], '') AS MentionIdentifier FROM mf")

NORMALIZE_THEMES_SQL = _q("""
SELECT nullif(f[8], '') AS raw,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(nullif(f[8], ''),
           'TAX_', '', 'g'), 'WB_', '', 'g'), '[0-9]+', ' ', 'g'), '_', ' ', 'g') AS Themes
FROM gf
""")

TRIM_THEME_SQL = _q("""
SELECT raw, trim(raw, ' ') AS Themes
FROM (SELECT unnest(string_split(Themes, ';')) AS raw FROM clean_gkg WHERE Themes IS NOT NULL)
""")

PARSE_INTEGER_SQL = _q("""
SELECT nullif(f[1], '') AS raw,
       CASE WHEN regexp_matches(nullif(f[1], ''), '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(f[1]) AS BIGINT) END AS value
FROM mf
""")

PARSE_FLOAT_SQL = _q("""
SELECT nullif(f[14], '') AS raw,
       CASE WHEN regexp_matches(f[14], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN try_cast(trim(f[14]) AS DOUBLE) END AS value
FROM mf
""")

PARSE_STAMP_TO_DATE_SQL = _q("""
SELECT nullif(f[3], '') AS raw, MentionTimeDate AS value FROM (
  SELECT f, CASE WHEN regexp_matches(f[3], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{10}$') THEN CAST(try_strptime(f[3], '%Y%m%d%H%M%S') AS DATE) END
            AS MentionTimeDate FROM mf)
""")

PARSE_COMPACT_DATE_SQL = _q("""
SELECT nullif(f[2], '') AS raw,
       CASE WHEN regexp_matches(f[2], '^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])[0-9]{4}$') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS value
FROM ef
""")

# The same rules over the spring feeds; clean mentions and documents also name their source file.
SPRING_RULES = (CLEANING_RULES.strip().replace("FROM mention_feed", "FROM spring_mention_feed")
                .replace("FROM gkg_feed", "FROM spring_gkg_feed").replace("FROM event_feed", "FROM spring_event_feed")
                .replace("\n  FROM mf", ", source_file\n  FROM mf").replace("\n  FROM gf", ", source_file\n  FROM gf"))

THEME_TONE_DRIVERS_SQL = "WITH " + SPRING_RULES + """
, rows AS (
  SELECT Themes, CAST(date_trunc('week', MentionTimeDate) AS DATE) AS week, MentionSourceName, MentionDocTone AS tone
  FROM fact WHERE MentionTimeDate IS NOT NULL AND MentionDocTone IS NOT NULL
),
means AS (SELECT Themes, week, avg(tone) AS mean, count(*) AS n FROM rows GROUP BY ALL),
pairs AS (
  SELECT a.Themes, a.week, a.mean - b.mean AS change, b.mean AS past, a.n, b.n AS old_n
  FROM means a JOIN means b ON a.Themes = b.Themes AND b.week = a.week - INTERVAL 7 DAY
)
SELECT p.Themes, p.week, r.MentionSourceName, count(*) FILTER (WHERE r.week = p.week) AS mentions,
       round(any_value(change), 9) AS change,
       round(coalesce(sum(tone - past) FILTER (WHERE r.week = p.week), 0) / any_value(n)
             - coalesce(sum(tone - past) FILTER (WHERE r.week < p.week), 0) / any_value(old_n), 9) AS contribution
FROM pairs p JOIN rows r ON r.Themes = p.Themes AND (r.week = p.week OR r.week = p.week - INTERVAL 7 DAY)
GROUP BY p.Themes, p.week, r.MentionSourceName
"""

THEME_TONE_AS_KNOWN_SQL = ("WITH old_themes AS (WITH " + CLEANING_RULES.strip() + " SELECT Themes FROM top_themes), "
                           "old_sources AS (WITH " + CLEANING_RULES.strip() + " SELECT MentionSourceName FROM top_sources), "
                           + SPRING_RULES + """
, pairs AS (
  SELECT m.MentionTimeDate, m.MentionDocTone AS tone, trim(t, ' ') AS Themes,
         coalesce(greatest(try_strptime(ms, '%Y%m%d%H%M%S'), try_strptime(ds, '%Y%m%d%H%M%S'))
                  <= m.MentionTimeDate + INTERVAL 1 DAY
                  AND try_strptime(ms, '%Y%m%d%H%M%S') IS NOT NULL AND try_strptime(ds, '%Y%m%d%H%M%S') IS NOT NULL, false) AS known
  FROM (SELECT m.*, m.source_file[1:14] AS ms, g.source_file[1:14] AS ds, unnest(string_split(g.Themes, ';')) AS t
        FROM clean_mentions m JOIN clean_gkg g ON m.MentionIdentifier = g.DocumentIdentifier
        WHERE m.MentionSourceName IN (SELECT MentionSourceName FROM old_sources) AND m.MentionTimeDate IS NOT NULL) m
)
SELECT Themes, MentionTimeDate, count(*) FILTER (WHERE known) AS known_count, avg(tone) FILTER (WHERE known) AS known_AvgTone,
       count(*) AS count, avg(tone) AS AvgTone
FROM pairs WHERE Themes IN (SELECT Themes FROM old_themes) GROUP BY Themes, MentionTimeDate
""")

SINK_PARQUET_APPEND_SQL = CLEAN_MENTIONS_SQL

SINK_PARQUET_OVERWRITE_SQL = TOP_THEMES_SQL

SINK_CSV_SQL = TOP_SOURCES_SQL

REPARTITION_FOR_WRITE_SQL = THEME_DAILY_TONE_SQL

PIPELINE_END_TO_END_SQL = END_TO_END_RUN_SQL


# Query name -> SQL, for every job above.
SQL_DEFINITIONS = {
    "clean_mentions": CLEAN_MENTIONS_SQL,
    "clean_gkg": CLEAN_GKG_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "latest_events": LATEST_EVENTS_SQL,
    "distinct_documents": DISTINCT_DOCUMENTS_SQL,
    "dedup_mentions": DEDUP_MENTIONS_SQL,
    "document_themes": DOCUMENT_THEMES_SQL,
    "theme_counts": THEME_COUNTS_SQL,
    "top_themes": TOP_THEMES_SQL,
    "source_counts": SOURCE_COUNTS_SQL,
    "top_sources": TOP_SOURCES_SQL,
    "mention_theme_fact": MENTION_THEME_FACT_SQL,
    "theme_daily_tone": THEME_DAILY_TONE_SQL,
    "theme_source_daily_tone": THEME_SOURCE_DAILY_TONE_SQL,
    "event_avg_tone": EVENT_AVG_TONE_SQL,
    "top_events": TOP_EVENTS_SQL,
    "theme_first_seen": THEME_FIRST_SEEN_SQL,
    "theme_monthly_top": THEME_MONTHLY_TOP_SQL,
    "theme_cooccurrence": THEME_COOCCURRENCE_SQL,
    "source_daily_volume": SOURCE_DAILY_VOLUME_SQL,
    "theme_daily_rank": THEME_DAILY_RANK_SQL,
    "theme_tone_rolling_7d": THEME_TONE_ROLLING_7D_SQL,
    "theme_tone_day_change": THEME_TONE_DAY_CHANGE_SQL,
    "tone_anomaly_days": TONE_ANOMALY_DAYS_SQL,
    "source_theme_share": SOURCE_THEME_SHARE_SQL,
    "theme_weekday_pivot": THEME_WEEKDAY_PIVOT_SQL,
    "tone_rollup": TONE_ROLLUP_SQL,
    "source_tone_bias": SOURCE_TONE_BIAS_SQL,
    "theme_momentum": THEME_MOMENTUM_SQL,
    "theme_tone_trend": THEME_TONE_TREND_SQL,
    "theme_tone_drivers": THEME_TONE_DRIVERS_SQL,
    "theme_tone_as_known": THEME_TONE_AS_KNOWN_SQL,
    "tone_distribution": TONE_DISTRIBUTION_SQL,
    "event_first_report": EVENT_FIRST_REPORT_SQL,
    "mention_lag_daily": MENTION_LAG_DAILY_SQL,
    "actor_pair_tone": ACTOR_PAIR_TONE_SQL,
    "event_root_daily": EVENT_ROOT_DAILY_SQL,
    "goldstein_tone_correlation": GOLDSTEIN_TONE_CORRELATION_SQL,
    "place_tone": PLACE_TONE_SQL,
    "event_source_reach": EVENT_SOURCE_REACH_SQL,
    "event_tone_consistency": EVENT_TONE_CONSISTENCY_SQL,
    "event_mention_counts": EVENT_MENTION_COUNTS_SQL,
    "event_map_cells": EVENT_MAP_CELLS_SQL,
    "orphan_mentions": ORPHAN_MENTIONS_SQL,
    "event_tone_impact": EVENT_TONE_IMPACT_SQL,
    "organization_weekly_brief": ORGANIZATION_WEEKLY_BRIEF_SQL,
    "feed_quality": FEED_QUALITY_SQL,
    "quarantine_lines": QUARANTINE_LINES_SQL,
    "load_log_reconcile": LOAD_LOG_RECONCILE_SQL,
    "daily_coverage": DAILY_COVERAGE_SQL,
    "resume_ingest": RESUME_INGEST_SQL,
    "serving_conform": SERVING_CONFORM_SQL,
    "serving_violations": SERVING_VIOLATIONS_SQL,
    "serving_table_audit": SERVING_TABLE_AUDIT_SQL,
    "serving_upsert_theme_day": SERVING_UPSERT_THEME_DAY_SQL,
    "end_to_end_run": END_TO_END_RUN_SQL,
    "stream_clean_mentions": STREAM_CLEAN_MENTIONS_SQL,
    "stream_dedup_lines": STREAM_DEDUP_LINES_SQL,
    "stream_late_mentions": STREAM_LATE_MENTIONS_SQL,
    "stream_source_windows": STREAM_SOURCE_WINDOWS_SQL,
    "stream_source_sliding_hour": STREAM_SOURCE_SLIDING_HOUR_SQL,
    "stream_event_bursts": STREAM_EVENT_BURSTS_SQL,
    "stream_theme_tone_windows": STREAM_THEME_TONE_WINDOWS_SQL,
    "stream_top_sources": STREAM_TOP_SOURCES_SQL,
    "split_named_columns": SPLIT_NAMED_COLUMNS_SQL,
    "project_columns": PROJECT_COLUMNS_SQL,
    "explode_themes": EXPLODE_THEMES_SQL,
    "filter_nonblank": FILTER_NONBLANK_SQL,
    "join_mention_document": JOIN_MENTION_DOCUMENT_SQL,
    "join_event_tone": JOIN_EVENT_TONE_SQL,
    "semi_join_top_themes": SEMI_JOIN_TOP_THEMES_SQL,
    "semi_join_top_sources": SEMI_JOIN_TOP_SOURCES_SQL,
    "string_split": STRING_SPLIT_SQL,
    "array_get": ARRAY_GET_SQL,
    "normalize_themes": NORMALIZE_THEMES_SQL,
    "trim_theme": TRIM_THEME_SQL,
    "parse_integer": PARSE_INTEGER_SQL,
    "parse_float": PARSE_FLOAT_SQL,
    "parse_stamp_to_date": PARSE_STAMP_TO_DATE_SQL,
    "parse_compact_date": PARSE_COMPACT_DATE_SQL,
    "sink_parquet_append": SINK_PARQUET_APPEND_SQL,
    "sink_parquet_overwrite": SINK_PARQUET_OVERWRITE_SQL,
    "sink_csv": SINK_CSV_SQL,
    "repartition_for_write": REPARTITION_FOR_WRITE_SQL,
    "pipeline_end_to_end": PIPELINE_END_TO_END_SQL,
}
