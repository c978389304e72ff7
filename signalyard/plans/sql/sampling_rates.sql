SELECT vehicle, channel, count(DISTINCT file) AS n_files, count(*) AS n_steps, min(step) AS min_step,
       median(step) AS median_step, max(step) AS max_step, 1 / median(step) AS rate_hz
FROM steps JOIN named USING (file)
GROUP BY vehicle, channel
