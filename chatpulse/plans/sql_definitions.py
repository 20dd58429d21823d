"""The queries restated in plain SQL (DuckDB dialect), as an independent check.

Each constant computes the same rows as the query of the same name, over
the landed tables registered as views ``chat_topic``, ``chat_log``,
``stream_polls`` and ``live_snapshots``.  They are written for clarity, not
speed: single-node SQL over the raw tables, with windows where the Spark
queries use blocked look-backs.  Timestamps are converted to naive UTC.
"""

# Chat facts: one row per topic position; payload fields only when the value is
# exactly one JSON object (no byte-order mark), a number becoming its text.
FACTS_CTE = r"""
rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
           timezone('UTC', "timestamp") AS ts, value
    FROM chat_topic
),
txt AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM rec
),
obj AS (
    SELECT *, coalesce(NOT starts_with(t, chr(65279))
                       AND json_type(TRY_CAST(t AS JSON)) = 'OBJECT', false) AS ok
    FROM txt
),
facts AS (
    SELECT "partition", "offset", ts,
           CASE WHEN ok THEN json_extract_string(TRY_CAST(t AS JSON), '$.username') END AS username,
           CASE WHEN ok THEN json_extract_string(TRY_CAST(t AS JSON), '$.channel') END AS channel,
           CASE WHEN ok THEN json_extract_string(TRY_CAST(t AS JSON), '$.message') END AS message,
           strftime(ts, '%Y-%m-%d') AS dt, CAST(hour(ts) AS INTEGER) AS hours,
           CAST(minute(ts) AS INTEGER) AS minutes,
           value, ok
    FROM obj
)"""

# Popular snapshots: viewers >= 10000, one row per (ts, id).
POPULAR_CTE = r"""
popular AS (
    SELECT DISTINCT ON (ts, id)
           * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', created_at) AS created_at,
                      timezone('UTC', updated_at) AS updated_at)
    FROM live_snapshots WHERE viewers >= 10000
)"""

# Distinct polls with their streams.
POLLS_CTE = r"""
polls AS (
    SELECT DISTINCT ON (ts) timezone('UTC', ts) AS ts, streams FROM stream_polls
),
tracked AS (
    SELECT DISTINCT ts, s.channel.name AS channel
    FROM (SELECT ts, unnest(list_filter(streams, lambda x: x.viewers >= 10000)[1:10]) AS s
          FROM polls WHERE streams IS NOT NULL)
),
seq AS (
    SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev_ts, row_number() OVER (ORDER BY ts) AS idx
    FROM polls WHERE streams IS NOT NULL
),
prev AS (
    SELECT seq.ts, tracked.channel FROM seq JOIN tracked ON tracked.ts = seq.prev_ts
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CHAT_DECODE_SQL = _with(FACTS_CTE) + """
SELECT "partition", "offset", ts, username, channel, message, dt, hours, minutes FROM facts"""

CHAT_RECORD_DEDUP_SQL = """
SELECT DISTINCT ON ("partition", "offset") "offset", "partition",
       timezone('UTC', "timestamp") AS "timestamp", value, topic
FROM chat_topic"""

CHAT_BAD_RECORDS_SQL = _with(FACTS_CTE) + """
SELECT "partition", "offset", ts AS "timestamp", value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT ok THEN 'not_json_object'
            ELSE 'missing_field' END AS reason
FROM facts
WHERE username IS NULL OR channel IS NULL OR message IS NULL"""

LATE_CHAT_RECORDS_SQL = """
WITH pos AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
           timezone('UTC', "timestamp") AS ts
    FROM chat_topic
),
marked AS (
    SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM pos
)
SELECT "partition", "offset", ts AS "timestamp", high AS max_earlier_ts,
       CAST((epoch_us(high) - epoch_us(ts)) // 1000 AS BIGINT) AS lateness_ms
FROM marked WHERE epoch_us(high) - epoch_us(ts) > 60000000"""

CHAT_COMMANDS_SQL = _with(FACTS_CTE) + """
SELECT "partition", "offset", ts, channel, username, message FROM facts WHERE message = '!join'"""

# A well-formed channel message line after stripping trailing white space.
_LINE = r"regexp_replace(line, '[ \t\r\n]+\z', '')"
_MESSAGE = (r"'^:([A-Za-z0-9_]+)![A-Za-z0-9_]+@[A-Za-z0-9_]+\.(?:tmi\.twitch\.tv|testserver\.local)"
            r" PRIVMSG #([A-Za-z0-9_]+) :([^\r\n]+)\z'")

IRC_MESSAGES_SQL = f"""
WITH l AS (SELECT seq, timezone('UTC', ts) AS ts, {_LINE} AS s FROM chat_log)
SELECT seq, ts, regexp_extract(s, {_MESSAGE}, 1) AS username,
       '#' || regexp_extract(s, {_MESSAGE}, 2) AS channel,
       regexp_extract(s, {_MESSAGE}, 3) AS message
FROM l WHERE regexp_full_match(s, {_MESSAGE})"""

IRC_LINE_KINDS_SQL = f"""
WITH l AS (SELECT seq, timezone('UTC', ts) AS ts, {_LINE} AS s FROM chat_log)
SELECT seq, ts,
       CASE WHEN regexp_full_match(s, {_MESSAGE}) THEN 'message'
            WHEN starts_with(s, 'PING') THEN 'ping'
            WHEN regexp_full_match(s, '^:[^\\r\\n]+ 001 [^\\r\\n]+ :connected to TMI\\z') THEN 'connected'
            WHEN s IN (':tmi.twitch.tv NOTICE * :Login unsuccessful', ':testserver.local NOTICE * :Login unsuccessful') THEN 'login_failed'
            ELSE 'other' END AS kind
FROM l"""


def _chat_counts(keys: str, entity: str) -> str:
    return _with(FACTS_CTE) + f"""
SELECT {keys}, {entity}, count(*) AS count FROM facts GROUP BY {keys}, {entity}"""


def _viewer_means(keys: str) -> str:
    return _with(POPULAR_CTE) + f"""
SELECT {keys}, channel, CAST(floor(sum(viewers) / count(*)) AS BIGINT) AS count
FROM popular GROUP BY {keys}, channel"""


CHAT_CHANNEL_BY_MINUTE_SQL = _chat_counts("dt, hours, minutes", "channel")
CHAT_CHANNEL_BY_HOUR_SQL = _chat_counts("dt, hours", "channel")
CHAT_CHANNEL_BY_DAY_SQL = _chat_counts("dt", "channel")
CHAT_USERNAME_BY_MINUTE_SQL = _chat_counts("dt, hours, minutes", "username")
CHAT_USERNAME_BY_HOUR_SQL = _chat_counts("dt, hours", "username")
CHAT_USERNAME_BY_DAY_SQL = _chat_counts("dt", "username")
LIVE_CHANNEL_BY_MINUTE_SQL = _viewer_means("dt, hours, minutes")
LIVE_CHANNEL_BY_HOUR_SQL = _viewer_means("dt, hours")
LIVE_CHANNEL_BY_DAY_SQL = _viewer_means("dt")

POPULAR_SNAPSHOTS_SQL = _with(POPULAR_CTE) + "\nSELECT * FROM popular"

# Older epoch-hour reports for as_of 2025-03-05 21:20:00: the 20:00 hour.
_REPORT_HOUR = "ts >= TIMESTAMP '2025-03-05 20:00:00' AND ts < TIMESTAMP '2025-03-05 21:00:00'"

ENGAGED_CHANNEL_REPORT_SQL = _with(FACTS_CTE) + f"""
SELECT '2025-03-05 20:00:00' AS hour, channel, count(*) AS num_messages
FROM facts WHERE {_REPORT_HOUR} GROUP BY channel
ORDER BY num_messages DESC, channel ASC NULLS LAST"""

ENGAGED_USER_REPORT_SQL = _with(FACTS_CTE) + f"""
SELECT '2025-03-05 20:00:00' AS hour, username, count(*) AS num_messages
FROM facts WHERE {_REPORT_HOUR} GROUP BY username
ORDER BY num_messages DESC, username ASC NULLS LAST"""

POPULAR_CHANNEL_REPORT_SQL = _with(POPULAR_CTE) + f"""
SELECT '2025-03-05 20:00:00' AS hour, channel,
       CAST(round_even(sum(viewers) / count(*), 0) AS DOUBLE) AS avg_viewers
FROM popular WHERE {_REPORT_HOUR} GROUP BY channel
ORDER BY avg_viewers DESC, channel ASC"""

CHATTERS_BY_CHANNEL_HOUR_SQL = _with(FACTS_CTE) + """
SELECT dt, hours, channel, count(DISTINCT username) AS chatters, count(*) AS messages
FROM facts GROUP BY dt, hours, channel"""

POPULARITY_VS_ENGAGEMENT_SQL = _with(FACTS_CTE, POPULAR_CTE) + """,
live AS (
    SELECT dt, hours, channel, CAST(floor(sum(viewers) / count(*)) AS BIGINT) AS avg_viewers
    FROM popular GROUP BY dt, hours, channel
),
chat AS (
    SELECT dt, hours, regexp_replace(channel, '^#', '') AS channel,
           count(*) AS messages, count(DISTINCT username) AS chatters
    FROM facts WHERE channel IS NOT NULL GROUP BY dt, hours, channel
)
SELECT live.dt, live.hours, live.channel, avg_viewers, messages, chatters
FROM live JOIN chat USING (dt, hours, channel)"""

ENGAGEMENT_CORRELATION_SQL = _with(FACTS_CTE, POPULAR_CTE) + """,
live AS (
    SELECT dt, channel, CAST(floor(sum(viewers) / count(*)) AS DOUBLE) AS v
    FROM popular GROUP BY dt, channel
),
chat AS (
    SELECT dt, regexp_replace(channel, '^#', '') AS channel,
           CAST(count(DISTINCT username) AS DOUBLE) AS c
    FROM facts WHERE channel IS NOT NULL GROUP BY dt, regexp_replace(channel, '^#', '')
),
m AS (SELECT * FROM live JOIN chat USING (dt, channel))
SELECT dt, count(*) AS channels,
       CASE WHEN count(*) >= 2 AND min(v) < max(v) AND min(c) < max(c)
            THEN covar_pop(v, c) / (stddev_pop(v) * stddev_pop(c)) END AS correlation
FROM m GROUP BY dt"""


def _series(source: str, start: str, unit: str, n: int, measure: str, slot: str) -> str:
    return f"""
spine AS (
    SELECT TIMESTAMP '{start}' + i * INTERVAL 1 {unit} AS bucket_start FROM range({n}) r(i)
),
agg AS (
    SELECT date_trunc('{unit}', ts) AS bucket_start, {measure} AS c FROM {source}
    GROUP BY 1
)
SELECT CAST({slot}(spine.bucket_start) AS INTEGER) AS slot, spine.bucket_start,
       CAST(coalesce(agg.c, -1) AS BIGINT) AS count
FROM spine LEFT JOIN agg USING (bucket_start) ORDER BY spine.bucket_start"""


# Trailing series for as_of 2025-03-05 21:07:30.
CHAT_MINUTE_SERIES_SQL = _with(FACTS_CTE) + "," + _series(
    "facts", "2025-03-05 20:08:00", "minute", 60, "count(*)", "minute")
VIEWER_MINUTE_SERIES_SQL = _with(POPULAR_CTE) + "," + _series(
    "popular", "2025-03-05 20:08:00", "minute", 60, "sum(viewers)", "minute")
CHAT_HOUR_SERIES_SQL = _with(FACTS_CTE) + "," + _series(
    "facts", "2025-03-04 22:00:00", "hour", 24, "count(*)", "hour")
VIEWER_HOUR_SERIES_SQL = _with(POPULAR_CTE) + """,
hourly AS (
    SELECT date_trunc('hour', ts) AS ts, channel, floor(sum(viewers) / count(*)) AS m
    FROM popular GROUP BY 1, 2
),""" + _series("hourly", "2025-03-04 22:00:00", "hour", 24, "sum(m)", "hour")


def _weekday(source: str, measure: str) -> str:
    return f"""
spine AS (
    SELECT strftime(DATE '2025-03-03' + CAST(i AS INTEGER), '%Y-%m-%d') AS dt FROM range(7) r(i)
),
agg AS (SELECT dt, {measure} AS c FROM {source} GROUP BY dt)
SELECT CAST(isodow(CAST(spine.dt AS DATE)) - 1 AS INTEGER) AS slot,
       strftime(CAST(spine.dt AS DATE), '%a') AS label, spine.dt,
       CAST(coalesce(agg.c, -1) AS BIGINT) AS count
FROM spine LEFT JOIN agg USING (dt) ORDER BY slot"""


# Weekday series for as_of 2025-03-09 12:00:00: 2025-03-03 to 2025-03-09.
CHAT_WEEKDAY_SERIES_SQL = _with(FACTS_CTE) + "," + _weekday("facts", "count(*)")
VIEWER_WEEKDAY_SERIES_SQL = _with(POPULAR_CTE) + """,
daily AS (
    SELECT dt, channel, floor(sum(viewers) / count(*)) AS m FROM popular GROUP BY 1, 2
),""" + _weekday("daily", "sum(m)")

# Leaderboards for as_of 2025-03-05 22:10:00: the 21:00 hour.
TOP_POPULAR_CHANNELS_SQL = _with(POPULAR_CTE) + """,
h AS (
    SELECT channel, CAST(floor(sum(viewers) / count(*)) AS BIGINT) AS count FROM popular
    WHERE dt = '2025-03-05' AND hours = 21 GROUP BY channel
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, channel) AS INTEGER) AS rank, channel, count
FROM h ORDER BY rank LIMIT 10"""

TOP_ENGAGED_CHANNELS_SQL = _with(FACTS_CTE) + """,
h AS (
    SELECT channel, count(*) AS count FROM facts
    WHERE dt = '2025-03-05' AND hours = 21 AND channel IS NOT NULL GROUP BY channel
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, regexp_replace(channel, '^#', ''), channel)
            AS INTEGER) AS rank,
       regexp_replace(channel, '^#', '') AS channel, count
FROM h ORDER BY rank LIMIT 10"""

TOP_ENGAGED_USERS_SQL = _with(FACTS_CTE) + """,
h AS (
    SELECT username, count(*) AS count FROM facts
    WHERE dt = '2025-03-05' AND hours = 21 AND username IS NOT NULL GROUP BY username
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, username) AS INTEGER) AS rank, username, count
FROM h ORDER BY rank LIMIT 10"""

HOURLY_CHANNEL_LEADERBOARD_SQL = _with(FACTS_CTE) + """,
h AS (
    SELECT dt, hours, channel, count(*) AS count FROM facts
    WHERE channel IS NOT NULL GROUP BY dt, hours, channel
),
r AS (
    SELECT dt, hours, regexp_replace(channel, '^#', '') AS shown, count,
           row_number() OVER (PARTITION BY dt, hours
                              ORDER BY count DESC, regexp_replace(channel, '^#', ''), channel) AS rank
    FROM h
)
SELECT dt, hours, CAST(rank AS INTEGER) AS rank, shown AS channel, count FROM r WHERE rank <= 10"""

HOURLY_USER_LEADERBOARD_SQL = _with(FACTS_CTE) + """,
h AS (
    SELECT dt, hours, username, count(*) AS count FROM facts
    WHERE username IS NOT NULL GROUP BY dt, hours, username
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY dt, hours ORDER BY count DESC, username) AS rank
    FROM h
)
SELECT dt, hours, CAST(rank AS INTEGER) AS rank, username, count FROM r WHERE rank <= 10"""

HOURLY_POPULAR_LEADERBOARD_SQL = _with(POPULAR_CTE) + """,
h AS (
    SELECT dt, hours, channel, CAST(floor(sum(viewers) / count(*)) AS BIGINT) AS count
    FROM popular GROUP BY dt, hours, channel
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY dt, hours ORDER BY count DESC, channel) AS rank
    FROM h
)
SELECT dt, hours, CAST(rank AS INTEGER) AS rank, channel, count FROM r WHERE rank <= 10"""

POLL_STREAMS_SQL = _with(POLLS_CTE) + """
SELECT ts, CAST(i AS INTEGER) AS pos, streams[i + 1].id AS id, streams[i + 1].viewers AS viewers,
       streams[i + 1].channel.name AS channel
FROM polls, range(len(streams)) r(i)
WHERE streams IS NOT NULL"""

SNAPSHOT_FLATTEN_SQL = _with(POLLS_CTE) + """,
el AS (
    SELECT ts, i AS pos, streams[i + 1] AS s FROM polls, range(len(streams)) r(i)
    WHERE streams IS NOT NULL
),
last AS (
    SELECT *, row_number() OVER (PARTITION BY ts, s.id ORDER BY pos DESC) AS k FROM el
)
SELECT CAST(hour(ts) AS INTEGER) AS hours, CAST(minute(ts) AS INTEGER) AS minutes, ts,
       strftime(ts, '%Y-%m-%d') AS dt, s.broadcast_platform,
       timezone('UTC', s.created_at) AS created_at, s.game, s.channel.status,
       timezone('UTC', s.channel.updated_at) AS updated_at, s.channel.privacy_options_enabled,
       s.channel.logo, s.channel.partner, s.channel.display_name, s.channel.followers,
       s.channel.broadcaster_language, s.channel.private_video, s.channel.description,
       s.channel.views, s.channel.name AS channel, s.channel.language, s.channel.mature,
       s.average_fps, CAST(s.id AS VARCHAR) AS id, s.viewers
FROM last WHERE k = 1"""

POLL_SUMMARY_SQL = _with(POLLS_CTE) + """
SELECT ts, CAST(len(list_filter(streams, lambda x: x.viewers >= 10000)) AS BIGINT) AS n_streams,
       array_to_string(list_transform(list_filter(streams, lambda x: x.viewers >= 10000),
                                      lambda x: x.channel.name), ',') AS channels
FROM polls WHERE streams IS NOT NULL"""

TOP_LIVE_STREAMS_SQL = _with(POLLS_CTE) + """,
el AS (
    SELECT ts, streams[i + 1] AS s FROM polls, range(len(streams)) r(i) WHERE streams IS NOT NULL
),
r AS (
    SELECT ts, s.id AS id, s.channel.name AS channel, s.viewers AS viewers,
           row_number() OVER (PARTITION BY ts ORDER BY s.viewers DESC, s.channel.name, s.id) AS rank
    FROM el
)
SELECT ts, CAST(rank AS INTEGER) AS rank, id, channel, viewers FROM r WHERE rank <= 100"""

TRACKED_CHANNELS_SQL = _with(POLLS_CTE) + "\nSELECT ts, channel FROM tracked"

CHANNELS_KEPT_SQL = _with(POLLS_CTE) + """
SELECT ts, channel FROM tracked INTERSECT SELECT ts, channel FROM prev"""

CHANNELS_LEFT_SQL = _with(POLLS_CTE) + """
SELECT ts, channel FROM prev EXCEPT SELECT ts, channel FROM tracked"""

CHANNELS_JOINED_SQL = _with(POLLS_CTE) + """
SELECT ts, channel FROM tracked EXCEPT SELECT ts, channel FROM prev"""

MEMBERSHIP_CHANGES_SQL = _with(POLLS_CTE) + """,
changes AS (
    SELECT ts, 'JOIN' AS action, channel
    FROM (SELECT ts, channel FROM tracked EXCEPT SELECT ts, channel FROM prev)
    UNION ALL
    SELECT ts, 'PART' AS action, channel
    FROM (SELECT ts, channel FROM prev EXCEPT SELECT ts, channel FROM tracked)
)
SELECT ts, action, string_agg('#' || channel, ',' ORDER BY '#' || channel) AS channels
FROM changes GROUP BY ts, action"""

TRACKED_CHANNEL_SPELLS_SQL = _with(POLLS_CTE) + """,
t AS (
    SELECT tracked.channel, seq.ts, seq.idx,
           seq.idx - row_number() OVER (PARTITION BY tracked.channel ORDER BY seq.idx) AS island
    FROM tracked JOIN seq USING (ts)
),
runs AS (
    SELECT channel, min(ts) AS joined_ts, max(idx) AS last_idx, count(*) AS polls
    FROM t GROUP BY channel, island
)
SELECT runs.channel, runs.joined_ts, seq.ts AS left_ts, runs.polls
FROM runs LEFT JOIN seq ON seq.idx = runs.last_idx + 1"""

DUPLICATE_MESSAGES_SQL = _with(FACTS_CTE) + """,
m AS (
    SELECT *, lag(ts) OVER (PARTITION BY message ORDER BY ts, "partition", "offset") AS prev_ts
    FROM facts WHERE message IS NOT NULL
)
SELECT "partition", "offset", ts, username, channel, message, prev_ts
FROM m WHERE prev_ts IS NOT NULL"""


# Query name -> statement, for the tests that compare the two.
SQL_BY_QUERY = {
    "chat_decode": CHAT_DECODE_SQL,
    "chat_record_dedup": CHAT_RECORD_DEDUP_SQL,
    "chat_bad_records": CHAT_BAD_RECORDS_SQL,
    "late_chat_records": LATE_CHAT_RECORDS_SQL,
    "chat_commands": CHAT_COMMANDS_SQL,
    "irc_messages": IRC_MESSAGES_SQL,
    "irc_line_kinds": IRC_LINE_KINDS_SQL,
    "chat_channel_by_minute": CHAT_CHANNEL_BY_MINUTE_SQL,
    "chat_channel_by_hour": CHAT_CHANNEL_BY_HOUR_SQL,
    "chat_channel_by_day": CHAT_CHANNEL_BY_DAY_SQL,
    "chat_username_by_minute": CHAT_USERNAME_BY_MINUTE_SQL,
    "chat_username_by_hour": CHAT_USERNAME_BY_HOUR_SQL,
    "chat_username_by_day": CHAT_USERNAME_BY_DAY_SQL,
    "live_channel_by_minute": LIVE_CHANNEL_BY_MINUTE_SQL,
    "live_channel_by_hour": LIVE_CHANNEL_BY_HOUR_SQL,
    "live_channel_by_day": LIVE_CHANNEL_BY_DAY_SQL,
    "popular_snapshots": POPULAR_SNAPSHOTS_SQL,
    "engaged_channel_report": ENGAGED_CHANNEL_REPORT_SQL,
    "engaged_user_report": ENGAGED_USER_REPORT_SQL,
    "popular_channel_report": POPULAR_CHANNEL_REPORT_SQL,
    "chatters_by_channel_hour": CHATTERS_BY_CHANNEL_HOUR_SQL,
    "popularity_vs_engagement": POPULARITY_VS_ENGAGEMENT_SQL,
    "engagement_correlation": ENGAGEMENT_CORRELATION_SQL,
    "chat_minute_series": CHAT_MINUTE_SERIES_SQL,
    "viewer_minute_series": VIEWER_MINUTE_SERIES_SQL,
    "chat_hour_series": CHAT_HOUR_SERIES_SQL,
    "viewer_hour_series": VIEWER_HOUR_SERIES_SQL,
    "chat_weekday_series": CHAT_WEEKDAY_SERIES_SQL,
    "viewer_weekday_series": VIEWER_WEEKDAY_SERIES_SQL,
    "top_popular_channels": TOP_POPULAR_CHANNELS_SQL,
    "top_engaged_channels": TOP_ENGAGED_CHANNELS_SQL,
    "top_engaged_users": TOP_ENGAGED_USERS_SQL,
    "hourly_channel_leaderboard": HOURLY_CHANNEL_LEADERBOARD_SQL,
    "hourly_user_leaderboard": HOURLY_USER_LEADERBOARD_SQL,
    "hourly_popular_leaderboard": HOURLY_POPULAR_LEADERBOARD_SQL,
    "poll_streams": POLL_STREAMS_SQL,
    "snapshot_flatten": SNAPSHOT_FLATTEN_SQL,
    "poll_summary": POLL_SUMMARY_SQL,
    "top_live_streams": TOP_LIVE_STREAMS_SQL,
    "tracked_channels": TRACKED_CHANNELS_SQL,
    "channels_kept": CHANNELS_KEPT_SQL,
    "channels_left": CHANNELS_LEFT_SQL,
    "channels_joined": CHANNELS_JOINED_SQL,
    "membership_changes": MEMBERSHIP_CHANGES_SQL,
    "tracked_channel_spells": TRACKED_CHANNEL_SPELLS_SQL,
}


# Anchored rate limit (window 6000 ms, 5 messages): walk each user's anchors
# recursively - the next anchor is the first message at least 6000 ms after the
# current one - then number the messages of each window.
RATE_CTE = r"""
m AS (
    SELECT "partition", "offset", ts, username, channel, dt, hours, epoch_us(ts) AS t,
           row_number() OVER (PARTITION BY username ORDER BY ts, "partition", "offset") AS rn
    FROM facts WHERE username IS NOT NULL
),
anchors AS (
    SELECT username, rn, t FROM m WHERE rn = 1
    UNION ALL
    SELECT a.username, min(m.rn), min(m.t)
    FROM anchors a JOIN m ON m.username = a.username AND m.t >= a.t + 6000000
    GROUP BY a.username
),
windows AS (
    SELECT m.*, a.rn AS anchor_rn, a.t AS anchor_t, m.rn - a.rn AS position
    FROM m ASOF JOIN anchors a ON m.username = a.username AND m.rn >= a.rn
)"""

RATE_LIMIT_OFFENDERS_SQL = "WITH RECURSIVE" + FACTS_CTE + "," + RATE_CTE + """
SELECT "partition", "offset", ts, username, channel, make_timestamp(anchor_t) AS window_start
FROM windows WHERE position >= 5"""

RATE_LIMIT_STATE_SQL = "WITH RECURSIVE" + FACTS_CTE + "," + RATE_CTE + """,
last AS (SELECT username, max(anchor_rn) AS anchor_rn FROM windows GROUP BY username)
SELECT w.username, make_timestamp(max(w.anchor_t) FILTER (WHERE w.anchor_rn = l.anchor_rn))
           AS window_start,
       CAST(least(count(*) FILTER (WHERE w.anchor_rn = l.anchor_rn), 5) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE w.position >= 5) AS BIGINT) AS flagged
FROM windows w JOIN last l USING (username) GROUP BY w.username"""

SPAM_SHARE_BY_CHANNEL_HOUR_SQL = "WITH RECURSIVE" + FACTS_CTE + "," + RATE_CTE + """,
limited AS (SELECT "partition", "offset" FROM windows WHERE position >= 5),
repeats AS (
    SELECT "partition", "offset" FROM (
        SELECT "partition", "offset",
               lag(ts) OVER (PARTITION BY message ORDER BY ts, "partition", "offset") AS prev_ts
        FROM facts WHERE message IS NOT NULL)
    WHERE prev_ts IS NOT NULL
),
marked AS (
    SELECT f.dt, f.hours, f.channel,
           l."offset" IS NOT NULL AS is_limited, r."offset" IS NOT NULL AS is_repeat
    FROM facts f
    LEFT JOIN limited l ON l."partition" = f."partition" AND l."offset" = f."offset"
    LEFT JOIN repeats r ON r."partition" = f."partition" AND r."offset" = f."offset"
)
SELECT dt, hours, channel, count(*) AS messages,
       CAST(sum(CAST(is_limited AS INTEGER)) AS BIGINT) AS rate_limited,
       CAST(sum(CAST(is_repeat AS INTEGER)) AS BIGINT) AS repeated,
       CAST(sum(CAST(is_limited OR is_repeat AS INTEGER)) AS BIGINT) AS flagged,
       sum(CAST(is_limited OR is_repeat AS INTEGER)) / count(*) AS flagged_share
FROM marked GROUP BY dt, hours, channel"""

SQL_BY_QUERY.update({
})


def _rollup_rows(rollup: str, keys: str, entity: str, source_sql: str) -> str:
    hours = "hours" if "hours" in keys else "CAST(NULL AS INTEGER)"
    minutes = "minutes" if "minutes" in keys else "CAST(NULL AS INTEGER)"
    return (f"SELECT '{rollup}' AS rollup, dt, {hours} AS hours, {minutes} AS minutes, "
            f"{entity} AS name, count FROM ({source_sql})")


_GRAIN_KEYS = {"minute": "dt, hours, minutes", "hour": "dt, hours", "day": "dt"}


def _rollup_union(names, where: str = "") -> str:
    parts = []
    for name in names:
        table, grain = name.rsplit("_by_", 1)
        entity = "username" if table == "chat_username" else "channel"
        keys = _GRAIN_KEYS[grain]
        source = (_chat_counts(keys, entity) if table.startswith("chat")
                  else _viewer_means(keys))
        label = name if not where else table
        parts.append(f"SELECT * FROM ({_rollup_rows(label, keys, entity, source)}) {where}")
    return "\nUNION ALL\n".join(parts)


ROLLUP_BACKFILL_JOB_SQL = _rollup_union(
    [f"{t}_by_{g}" for g in ("minute", "hour", "day")
     for t in ("chat_channel", "chat_username", "live_channel")])

# Scheduled slices for the default as_of of each job.
ROLLUP_MINUTE_JOB_SQL = _rollup_union(
    ["chat_channel_by_minute", "chat_username_by_minute", "live_channel_by_minute"],
    "WHERE dt = '2025-03-05' AND hours = 21 AND minutes = 0")
ROLLUP_HOUR_JOB_SQL = _rollup_union(
    ["chat_channel_by_hour", "chat_username_by_hour", "live_channel_by_hour"],
    "WHERE dt = '2025-03-05' AND hours = 23")
ROLLUP_DAY_JOB_SQL = _rollup_union(
    ["chat_channel_by_day", "chat_username_by_day", "live_channel_by_day"],
    "WHERE dt = '2025-03-05'")

EPOCH_HOUR_REPORT_JOB_SQL = f"""
SELECT 'engaged_channel' AS report, hour, channel AS name, CAST(num_messages AS DOUBLE) AS value
FROM ({ENGAGED_CHANNEL_REPORT_SQL})
UNION ALL
SELECT 'engaged_user', hour, username, CAST(num_messages AS DOUBLE) FROM ({ENGAGED_USER_REPORT_SQL})
UNION ALL
SELECT 'popular_channel', hour, channel, avg_viewers FROM ({POPULAR_CHANNEL_REPORT_SQL})"""

# Dashboard panels for as_of 2025-03-05 22:10:00.
_BOARD_MINUTES = _with(FACTS_CTE) + "," + _series(
    "facts", "2025-03-05 21:11:00", "minute", 60, "count(*)", "minute")
_BOARD_VIEWER_MINUTES = _with(POPULAR_CTE) + "," + _series(
    "popular", "2025-03-05 21:11:00", "minute", 60, "sum(viewers)", "minute")
_BOARD_HOURS = _with(FACTS_CTE) + "," + _series(
    "facts", "2025-03-04 23:00:00", "hour", 24, "count(*)", "hour")
_BOARD_VIEWER_HOURS = _with(POPULAR_CTE) + """,
hourly AS (
    SELECT date_trunc('hour', ts) AS ts, channel, floor(sum(viewers) / count(*)) AS m
    FROM popular GROUP BY 1, 2
),""" + _series("hourly", "2025-03-04 23:00:00", "hour", 24, "sum(m)", "hour")
_BOARD_DAYS = _with(FACTS_CTE) + """,
spine AS (
    SELECT strftime(DATE '2025-02-27' + CAST(i AS INTEGER), '%Y-%m-%d') AS dt FROM range(7) r(i)
),
agg AS (SELECT dt, count(*) AS c FROM facts GROUP BY dt)
SELECT CAST(isodow(CAST(spine.dt AS DATE)) - 1 AS INTEGER) AS slot,
       strftime(CAST(spine.dt AS DATE), '%a') AS label, spine.dt,
       CAST(coalesce(agg.c, -1) AS BIGINT) AS count
FROM spine LEFT JOIN agg USING (dt)"""
_BOARD_VIEWER_DAYS = _with(POPULAR_CTE) + """,
daily AS (
    SELECT dt, channel, floor(sum(viewers) / count(*)) AS m FROM popular GROUP BY 1, 2
),
spine AS (
    SELECT strftime(DATE '2025-02-27' + CAST(i AS INTEGER), '%Y-%m-%d') AS dt FROM range(7) r(i)
),
agg AS (SELECT dt, sum(m) AS c FROM daily GROUP BY dt)
SELECT CAST(isodow(CAST(spine.dt AS DATE)) - 1 AS INTEGER) AS slot,
       strftime(CAST(spine.dt AS DATE), '%a') AS label, spine.dt,
       CAST(coalesce(agg.c, -1) AS BIGINT) AS count
FROM spine LEFT JOIN agg USING (dt)"""

DASHBOARD_JOB_SQL = f"""
SELECT 'chat_minute' AS panel, slot AS position, strftime(bucket_start, '%Y-%m-%d %H:%M') AS label,
       count AS value FROM ({_BOARD_MINUTES})
UNION ALL SELECT 'viewer_minute', slot, strftime(bucket_start, '%Y-%m-%d %H:%M'), count
FROM ({_BOARD_VIEWER_MINUTES})
UNION ALL SELECT 'chat_hour', slot, strftime(bucket_start, '%Y-%m-%d %H:%M'), count
FROM ({_BOARD_HOURS})
UNION ALL SELECT 'viewer_hour', slot, strftime(bucket_start, '%Y-%m-%d %H:%M'), count
FROM ({_BOARD_VIEWER_HOURS})
UNION ALL SELECT 'chat_weekday', slot, label, count FROM ({_BOARD_DAYS})
UNION ALL SELECT 'viewer_weekday', slot, label, count FROM ({_BOARD_VIEWER_DAYS})
UNION ALL SELECT 'top_popular_channels', rank, channel, count FROM ({TOP_POPULAR_CHANNELS_SQL})
UNION ALL SELECT 'top_engaged_channels', rank, channel, count FROM ({TOP_ENGAGED_CHANNELS_SQL})
UNION ALL SELECT 'top_engaged_users', rank, username, count FROM ({TOP_ENGAGED_USERS_SQL})"""

SNAPSHOT_POLLER_JOB_SQL = f"SELECT * FROM ({SNAPSHOT_FLATTEN_SQL}) WHERE viewers >= 10000"

SQL_BY_QUERY.update({
    "chat_collector_job": IRC_MESSAGES_SQL,
    "snapshot_poller_job": SNAPSHOT_POLLER_JOB_SQL,
    "chat_stream_job": CHAT_DECODE_SQL,
    "stream_channel_minute": CHAT_CHANNEL_BY_MINUTE_SQL,
    "stream_username_minute": CHAT_USERNAME_BY_MINUTE_SQL,
    "rollup_minute_job": ROLLUP_MINUTE_JOB_SQL,
    "rollup_hour_job": ROLLUP_HOUR_JOB_SQL,
    "rollup_day_job": ROLLUP_DAY_JOB_SQL,
    "rollup_backfill_job": ROLLUP_BACKFILL_JOB_SQL,
    "epoch_hour_report_job": EPOCH_HOUR_REPORT_JOB_SQL,
    "dashboard_job": DASHBOARD_JOB_SQL,
})
