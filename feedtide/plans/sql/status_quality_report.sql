SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS announced,
       count(*) FILTER (is_object IS NOT TRUE) AS not_json,
       count(*) FILTER (is_object AND has_account IS NOT TRUE) AS no_account,
       count(*) FILTER (has_account AND has_tags IS NOT TRUE) AS no_tags,
       count(*) FILTER (has_account AND has_tags AND created_at IS NULL) AS bad_time,
       count(*) FILTER (has_account AND has_tags AND created_at IS NOT NULL) AS published
FROM status_fields
WHERE kind = 'update'
GROUP BY ALL
