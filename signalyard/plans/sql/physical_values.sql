SELECT file, channel, t, dtype, value_int, value_float, value_text FROM first_samples
