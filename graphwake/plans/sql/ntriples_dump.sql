SELECT DISTINCT
    doc_uri,
    if(s_kind = 'bnode', '_:' || s, '<' || s || '>') || ' <' || p || '> ' || CASE o_kind
        WHEN 'uri' THEN '<' || o || '>'
        WHEN 'bnode' THEN '_:' || o
        ELSE '"'
            || o.replace('\', '\\').replace('"', '\"')
                .replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(9), '\t')
            || '"' || coalesce('@' || o_lang, '^^<' || o_datatype || '>', '')
    END || ' .' AS line
FROM triples
