-- The cells of earnings files that are not blank, each with its readable date.
SELECT DISTINCT *,
       coalesce(date_val, CASE WHEN regexp_full_match(word, '\d{1,2}/\d{1,2}/\d{4}') AND word NOT LIKE '%/0000'
                               THEN try_strptime(word, '%m/%d/%Y')::DATE END) AS day,
       strftime(day, '%Y-Q') || quarter(day) AS yr_qtr
FROM (SELECT *, split_part(text_val, ' ', 1) AS word FROM sheet_cells)
WHERE file_name LIKE 'index-eps%.xlsx' AND (text_val IS NOT NULL OR num_val IS NOT NULL OR date_val IS NOT NULL)
