SELECT count(*) AS n, avg(delay) AS mean_days, median(delay) AS median_days FROM charted_delays
