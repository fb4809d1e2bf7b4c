SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS content,
    regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
    regexp_extract_all(
        translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS lower_words
FROM documents
