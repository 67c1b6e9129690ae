SELECT *, timezone('UTC', ts) AS seen_at FROM traffic_hits
WHERE seen_at >= TIMESTAMP '2019-12-18' AND seen_at < TIMESTAMP '2020-01-01'
