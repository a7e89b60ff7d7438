WITH calls AS (
    SELECT DISTINCT
        seq, date_trunc('hour', issued_at) AS hour_start, op,
        tx_id IN (SELECT tx_id FROM mutations WHERE op = 'commit') AS has_commit,
        tx_id IN (SELECT tx_id FROM mutations WHERE op = 'rollback') AS has_rollback
    FROM mutations
    WHERE op NOT IN ('commit', 'rollback')
)
SELECT
    hour_start,
    op,
    count(*) FILTER (has_commit) AS committed,
    count(*) FILTER (has_rollback AND NOT has_commit) AS rolled_back,
    count(*) FILTER (NOT has_rollback AND NOT has_commit) AS unfinished
FROM calls
GROUP BY ALL
