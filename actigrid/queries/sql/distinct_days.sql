-- uses: samples
SELECT
    series_id, calendar_date,
    row_number() OVER (PARTITION BY series_id ORDER BY calendar_date) - 1 AS day_number,
    strftime(calendar_date, 'ts_%Y%-m%-d') AS time_label,
    strftime(calendar_date, 'm_%Y%-m%-d') AS mask_label,
    strftime(calendar_date, 'dt_%Y%-m%-d') AS delta_label,
    count(*) AS n_samples
FROM (SELECT series_id, event_start::DATE AS calendar_date FROM samples)
GROUP BY series_id, calendar_date
