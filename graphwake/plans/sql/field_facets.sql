-- uses: stored_values
SELECT
    field,
    (row_number() OVER (PARTITION BY field ORDER BY documents DESC, value))::INT AS place,
    value,
    documents,
    field_documents
FROM (SELECT field, value, count(DISTINCT id) AS documents FROM stored_values GROUP BY ALL)
JOIN (SELECT field, count(DISTINCT id) AS field_documents FROM stored_values GROUP BY ALL) USING (field)
WHERE field <> 'id'
QUALIFY place <= 10
