SELECT job_id
FROM defined_jobs
WHERE lower(rtrim(name, ' '))
      IN ('queue health sweep', 'log trim nightly', 'baseline rebuild', 'retired watcher')
