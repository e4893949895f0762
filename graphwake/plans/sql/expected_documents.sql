-- The search document of every resource that has one.
-- uses: named_fields, indexable_resources
SELECT uri AS id, [{'field': 'id', 'vals': [uri]}] || [f FOR f IN fields IF f.field <> 'id'] AS fields
FROM named_fields
JOIN indexable_resources USING (uri)
WHERE indexable
