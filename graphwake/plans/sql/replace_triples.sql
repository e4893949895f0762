-- uses: indexable_resources
WITH refreshed AS (SELECT uri FROM indexable_resources WHERE indexable)
SELECT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM store_triples ANTI JOIN refreshed ON uri = s
UNION
SELECT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM triples SEMI JOIN refreshed ON uri = doc_uri
