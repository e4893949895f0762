-- uses: search_documents
SELECT
    field,
    count(DISTINCT id) AS documents,
    count(*) AS value_count,
    max(pos) + 1 AS max_values,
    max(length(value))::INT AS max_length,
    bool_and(regexp_full_match(value, '-?[0-9]+')) AS all_integers
FROM search_documents
GROUP BY field
