WITH current_labels AS (
    SELECT integer_at(payload, 'label.id') AS label_id, repo_id, text_at(payload, 'label.name') AS name,
           concat_ws(' ', name, text_at(payload, 'label.description')) AS searched
    FROM deliveries
    WHERE event_name = 'label' AND repo_id IS NOT NULL AND label_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY received_at DESC, delivery_id DESC) = 1
        AND action IS DISTINCT FROM 'deleted'
)
SELECT label_id, repo_id, name, count_word(searched, 'cache') AS score,
       row_number() OVER (PARTITION BY repo_id ORDER BY score DESC, label_id) AS position,
       count(*) OVER (PARTITION BY repo_id) AS total_count
FROM current_labels
WHERE score > 0
