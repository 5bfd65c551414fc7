-- The lines with six well-formed fields, of which the first two are empty or whole numbers that fit.
SELECT line_id, try_cast(fields[1] AS INTEGER) AS target, try_cast(fields[2] AS BIGINT) AS ids,
       fields[3] AS tweet_date, fields[4] AS flag, fields[5] AS tweet_user, fields[6] AS tweet
FROM (
    SELECT line_id, line,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM (
        SELECT line_id,
               array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(raw_line), '..')], '') AS line
        FROM labelled_csv
    )
)
WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}')
  AND (fields[1] IS NULL OR regexp_full_match(fields[1], '[+-]?\d+') AND target IS NOT NULL)
  AND (fields[2] IS NULL OR regexp_full_match(fields[2], '[+-]?\d+') AND ids IS NOT NULL)
