SELECT * EXCLUDE (job_id, loaded_at)
FROM decode_history
WHERE job_id = (SELECT job_id FROM decode_history GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
