-- uses: availability_cells
SELECT * FROM availability_cells PIVOT (
    max(metric_value) FOR country IN (
        'MY' AS value_my, 'TH' AS value_th, 'TW' AS value_tw, 'ID' AS value_id, 'VN' AS value_vn, 'PH' AS value_ph
    )
    GROUP BY block, metric
)
