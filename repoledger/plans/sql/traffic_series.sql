SELECT repo_id, kind, period, period_start, count(*) AS n_hits, count(DISTINCT visitor_id) AS uniques
FROM (
    SELECT *, unnest(['day', 'week', 'total']) AS period,
           unnest([CAST(seen_at AS DATE), sunday_of(seen_at), DATE '2019-12-18']) AS period_start
    FROM recent_hits
    WHERE kind IN ('view', 'clone')
)
GROUP BY ALL
