WITH planned AS (
    SELECT r.job_id,
           date_trunc('second', if(last_executed_step_id IS NULL, start_execution_date,
                                   last_executed_step_date))
           + to_seconds((SELECT sum(avg_duration_seconds)::BIGINT
                         FROM step_baselines b
                         WHERE b.job_id = r.job_id
                           AND b.step_id >= coalesce(last_executed_step_id, b.step_id)))
               AS planned_end
    FROM running_jobs r
)
SELECT job_id, planned_end, if(ahead < 0, 0, ahead) AS remaining_seconds,
       if(ahead > 0, 0, -ahead) AS behind_seconds
FROM (SELECT *, date_diff('second', TIMESTAMP '2024-04-30 05:00:20', planned_end) AS ahead
      FROM planned)
