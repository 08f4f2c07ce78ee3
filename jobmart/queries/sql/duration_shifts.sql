WITH daily AS (
    SELECT job_id, start_time::DATE AS run_day, avg(ln(1 + duration_seconds)) AS level
    FROM job_runs SEMI JOIN complete_runs USING (job_id, job_instance)
    GROUP BY ALL
), splits AS (
    SELECT job_id, cut.run_day AS shifted_on, var_pop(d.level) AS variance,
           count(*) FILTER (d.run_day < cut.run_day) AS days_before,
           count(*) FILTER (d.run_day >= cut.run_day) AS days_after,
           avg(d.level) FILTER (d.run_day < cut.run_day) AS level_before,
           avg(d.level) FILTER (d.run_day >= cut.run_day) AS level_after,
           (days_before * var_pop(d.level) FILTER (d.run_day < cut.run_day)
            + days_after * var_pop(d.level) FILTER (d.run_day >= cut.run_day)) / count(*)
               AS unexplained
    FROM daily cut JOIN daily d USING (job_id)
    GROUP BY job_id, cut.run_day
    HAVING least(days_before, days_after) >= 7
)
SELECT job_id, shifted_on, days_before, days_after, exp(level_before) - 1 AS seconds_before,
       exp(level_after) - 1 AS seconds_after
FROM splits
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY round(unexplained, 9), shifted_on) = 1
    AND abs(level_after - level_before) >= ln(1.5) AND unexplained <= variance / 2
