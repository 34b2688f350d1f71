SELECT floor((epoch_us(report_date_time) - epoch_us(offense_date)) / 86400e6)::BIGINT AS delay
FROM recent_incidents
WHERE delay BETWEEN 0 AND 60
