SELECT *
FROM selected_incidents
WHERE year(offense_date) IN (2024, 2025)
    AND month(offense_date) BETWEEN 3 AND 10
    AND day(offense_date) <= 28
    AND offense_sub_category
        IN ('PETTY TAKING', 'VEHICLE BREAK-IN', 'FORCED ENTRY', 'DAMAGE, DEFACEMENT')
