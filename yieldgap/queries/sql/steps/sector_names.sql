-- uses: filled
SELECT index_id, file_name, row_no,
       array_to_string(string_split(regexp_replace(split_part(text_val, ' (', 1), ' +$', ''), ' ')[3:], '_')
           AS sector
FROM filled
WHERE sheet = 'SECTOR EPS' AND col_no = 1 AND sector <> ''
