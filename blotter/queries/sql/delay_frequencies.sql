SELECT delay // 2 * 2 AS from_days, count(*) AS n FROM charted_delays GROUP BY ALL
