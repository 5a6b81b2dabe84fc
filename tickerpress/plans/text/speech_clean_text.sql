-- uses: speech_documents
SELECT
    doc_id,
    file_path,
    trim(regexp_replace(lower(content), '(<[^>\n\v\f\r\x85\x{2028}\x{2029}]*>|[\p{Nd}\pP\s\v\x85\pZ])+', ' ', 'g'))
        AS clean_text
FROM speech_documents
