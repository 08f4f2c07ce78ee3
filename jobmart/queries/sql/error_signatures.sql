SELECT trim(regexp_replace(regexp_replace(
           translate(regexp_extract(message, '^[^\r\n]*'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS signature,
       count(*) AS occurrences, count(DISTINCT job_id) AS job_count,
       min(instance_id) AS first_instance_id
FROM checked_log
WHERE step_id > 0 AND run_status IN (0, 2) AND message IS NOT NULL
GROUP BY ALL
