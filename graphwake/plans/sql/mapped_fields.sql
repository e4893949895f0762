-- uses: transform_keys
WITH own AS (
    SELECT uri, transform_key, p, o, o_kind FROM transform_keys JOIN triples ON doc_uri = uri AND s = source_uri
),
field_values AS (
    SELECT DISTINCT uri, field, o AS value
    FROM own
    JOIN field_mappings AS rules ON rules.transform_key = own.transform_key AND predicate = p
    WHERE o_kind <> 'bnode' AND (rdf_type IS NULL OR EXISTS (
        FROM own AS typed
        WHERE typed.uri = own.uri AND typed.p = 'urn:rdf#type' AND typed.o_kind = 'uri' AND typed.o = rdf_type
    ))
)
SELECT uri, field, (row_number() OVER (PARTITION BY uri, field ORDER BY value) - 1)::INT AS pos, value
FROM field_values
