WITH prepared AS (
    SELECT
        file_path,
        row_no,
        list_filter(cells, lambda c: c.col_name = 'flex-auto') AS text_cells,
        coalesce(list_aggregate(list_transform(cells, lambda c: c.cell_text), 'string_agg', ' '), '') AS all_cells
    FROM (SELECT DISTINCT * FROM speech_rows)
)
SELECT
    row_number() OVER (ORDER BY file_path) AS doc_id,
    file_path,
    count(*) AS n_rows,
    CASE
        WHEN file_path LIKE '%.csv' AND file_path ILIKE '%rollcall%' THEN
            CASE WHEN max(len(text_cells)) > 0
                THEN string_agg(coalesce(text_cells[1].cell_text, ''), chr(10) ORDER BY row_no) END
        WHEN file_path LIKE '%.csv' OR file_path LIKE '%.pdf' THEN
            string_agg(all_cells, chr(10) ORDER BY row_no)
    END AS content
FROM prepared
GROUP BY file_path
