SELECT
    *,
    CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN format(
        'POINT ({} {})',
        regexp_replace(longitude::VARCHAR, '\.0$', ''),
        regexp_replace(latitude::VARCHAR, '\.0$', ''))
    END AS geometry
FROM incidents
