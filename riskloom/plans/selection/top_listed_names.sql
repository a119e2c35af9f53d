-- The 200 listed names with the greatest weight.
SELECT feature
FROM feature_list
GROUP BY feature
ORDER BY max(weight) FILTER (isfinite(weight)) DESC NULLS LAST, feature
LIMIT 200
