-- The steps that reach a sink of named fields.
-- uses: parent_cascade, expected_documents
SELECT * FROM parent_cascade WHERE action = 'remove' OR uri IN (SELECT id FROM expected_documents)
