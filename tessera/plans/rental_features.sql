-- Labelled rental rows: nine features and the count.
SELECT instant, CAST(any_value(cnt) AS DOUBLE) AS label,
       any_value([CAST(season AS DOUBLE), yr, mnth, hr, holiday, weekday, workingday, temp, atemp]) AS features
FROM hourly_rentals GROUP BY instant
