WITH named AS (
    SELECT job_id, step_id,
           replace(unnest(regexp_extract_all(
               command,
               '(?i)sp_start_job\]?[ \t\r\n]+(?:@job_name[ \t\r\n]*=[ \t\r\n]*)?'
               || 'N?''((?:[^'']|'''')*)''',
               1)), '''''', '''') AS child_name
    FROM defined_steps
)
SELECT DISTINCT n.*, j.job_id AS child_job_id
FROM named n LEFT JOIN defined_jobs j ON lower(rtrim(j.name, ' ')) = lower(rtrim(child_name, ' '))
