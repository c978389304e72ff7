SELECT x.file AS file_a, y.file AS file_b, vehicle,
       make_timestamp(greatest(x.begins, y.begins)) AS overlap_start,
       make_timestamp(least(x.ends, y.ends)) AS overlap_end,
       string_split(x.file, '/')[-1] = string_split(y.file, '/')[-1] AS same_base_name
FROM spans x JOIN spans y USING (vehicle)
WHERE x.file < y.file AND greatest(x.begins, y.begins) < least(x.ends, y.ends)
