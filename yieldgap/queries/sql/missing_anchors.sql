-- uses: earnings_files, label_rows, annual_runs
SELECT *, CASE anchor WHEN 'fundamentals' THEN 'QUARTERLY DATA' WHEN 'annual_run' THEN 'SECTOR EPS'
                      ELSE 'ESTIMATES&PEs' END AS sheet
FROM (
    SELECT index_id, file_name,
           unnest(['as_of', 'estimates', 'actuals', 'margins', 'fundamentals', 'annual_run']) AS anchor
    FROM earnings_files
    EXCEPT SELECT index_id, file_name, anchor FROM label_rows
    EXCEPT SELECT index_id, file_name, 'annual_run' FROM annual_runs
)
