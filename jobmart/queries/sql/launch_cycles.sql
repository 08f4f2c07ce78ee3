SELECT there.job_id, min(back.job_id) AS loop_id, count(*) AS loop_size,
       bool_or(there.job_id = back.job_id AND there.hops = 1) AS launches_itself
FROM launch_closure there
JOIN launch_closure back
  ON back.job_id = there.downstream_job_id AND back.downstream_job_id = there.job_id
GROUP BY there.job_id
