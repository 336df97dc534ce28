-- uses: availability_cells, replenishment_cells
SELECT 'availability' AS summary_name, *, DATE '2024-05-19' AS report_date FROM availability_cells
UNION ALL
SELECT 'replenishment', *, DATE '2024-05-19' FROM replenishment_cells
