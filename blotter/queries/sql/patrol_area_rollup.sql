SELECT
    offense_month,
    ['beat', 'sector', 'precinct', 'city'][1 + bit_count(grouping(precinct, sector, beat))]
        AS area_level,
    precinct, sector, beat,
    count(*) AS n,
    count(*) FILTER (offense_category = 'VIOLENT CRIME') AS n_violent,
    avg(delay) FILTER (delay BETWEEN 0 AND 60) AS mean_delay_days
FROM (
    SELECT
        date_trunc('month', offense_date)::DATE AS offense_month,
        coalesce(precinct, '-') AS precinct,
        coalesce(sector, '-') AS sector,
        coalesce(beat, '-') AS beat,
        offense_category,
        floor((epoch_us(report_date_time) - epoch_us(offense_date)) / 86400e6) AS delay
    FROM incidents
)
GROUP BY offense_month, ROLLUP (precinct, sector, beat)
