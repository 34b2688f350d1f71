SELECT * EXCLUDE (labelled, shown, readable, complete, criminal, is_clean)
    REPLACE (valid_number(longitude) AS longitude, valid_number(latitude) AS latitude)
FROM checked_feed
WHERE is_clean
