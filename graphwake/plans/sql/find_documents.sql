-- uses: stored_values
WITH conditions (search_name, field, value, needed) AS (
    VALUES
        ('topic', 'subject', 'velmorith', 1),
        ('two_topics', 'subject', 'velmorith', 2),
        ('two_topics', 'subject', 'quendrask', 2),
        ('masters', 'filename', 'master.tif', 2),
        ('masters', 'format', 'image/tiff', 2)
),
found AS (
    SELECT search_name, id
    FROM conditions
    JOIN (SELECT DISTINCT id, field, value FROM stored_values) USING (field, value)
    GROUP BY search_name, id, needed
    HAVING count(*) = needed
)
SELECT search_name, id, value AS title
FROM found
LEFT JOIN (SELECT * FROM stored_values WHERE field = 'title' AND pos = 0) USING (id)
