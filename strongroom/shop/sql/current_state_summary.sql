WITH staged AS (
    SELECT coalesce(user_id, -1) AS user_id, coalesce(event_type, '') AS state, ts, event_id
    FROM events
    WHERE ts IS NOT NULL
), per_time AS (
    SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id, state) = 1
), kept AS (
    SELECT * FROM per_time QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT event_type, count(*) AS user_count, sum(versions)::BIGINT AS version_count
FROM (SELECT last(state ORDER BY ts) AS event_type, count(*) AS versions FROM kept GROUP BY user_id)
GROUP BY ALL
