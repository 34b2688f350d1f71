SELECT
    (SELECT count(*) FROM selected_incidents) AS n_selected,
    count(*) AS n_recent,
    (SELECT count(*) FROM charted_delays) AS n_delay,
    least(min(offense_date), min(report_date_time))::DATE AS first_day,
    greatest(max(offense_date), max(report_date_time))::DATE AS last_day
FROM recent_incidents
