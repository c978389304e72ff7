SELECT pair_id, channel, file, baseline_file,
       (row_number() OVER (PARTITION BY pair_id ORDER BY channel))::INT AS sort_pos
FROM recording_pairs p JOIN channels c USING (file)
WHERE NOT EXISTS (FROM channels base WHERE base.file = p.baseline_file AND base.channel = c.channel)
