SELECT crime_against_category, count(*) AS n_before, count(*) FILTER (is_clean) AS n_after
FROM checked_feed
WHERE labelled AND crime_against_category IS NOT NULL
GROUP BY ALL
