SELECT * FROM step_baselines
