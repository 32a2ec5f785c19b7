-- uses: cross_day_repeats
SELECT
    series_id, day_index, slot,
    'dt_' || day_index % 7 AS day_column,
    anglez_numrepeat AS n_repeats,
    anglez_nancounter AS nan_counter
FROM cross_day_repeats
