-- The relation "cells" with each text feature replaced by one 0/1 column per level, and one for nan.
SELECT case_id, feature, feature AS column_name, false AS is_indicator, num_value
FROM cells
WHERE NOT is_text
UNION ALL
SELECT case_id, feature, feature || '_' || level, true, (coalesce(text_value, 'nan') = level)::DOUBLE
FROM cells
JOIN (SELECT DISTINCT feature, unnest([coalesce(text_value, 'nan'), 'nan']) AS level
      FROM cells WHERE is_text) USING (feature)
