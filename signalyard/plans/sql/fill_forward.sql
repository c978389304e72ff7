SELECT i.file, i.t, cruise.number AS Cruise, gear.number AS Gear, marker.value_text AS Marker
FROM instants i
ASOF LEFT JOIN (FROM first_samples WHERE channel = 'Cruise' AND number IS NOT NULL) cruise
    ON cruise.file = i.file AND cruise.t <= i.t
ASOF LEFT JOIN (FROM first_samples WHERE channel = 'Gear' AND number IS NOT NULL) gear
    ON gear.file = i.file AND gear.t <= i.t
ASOF LEFT JOIN (FROM first_samples WHERE channel = 'Marker' AND value_text IS NOT NULL) marker
    ON marker.file = i.file AND marker.t <= i.t
