-- format_dates
SELECT review_id, strftime(Date, '%Y-%m-%d') AS Date FROM cleaned
