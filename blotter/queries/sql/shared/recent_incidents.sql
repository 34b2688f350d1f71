SELECT * FROM selected_incidents WHERE year(offense_date) >= 2025 AND year(report_date_time) >= 2025
