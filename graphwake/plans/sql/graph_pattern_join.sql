WITH titles AS (SELECT s, o FROM store_triples WHERE p = 'urn:dc#title' AND o_kind = 'literal'),
links AS (SELECT s, p, o FROM store_triples WHERE o_kind = 'uri')
SELECT DISTINCT
    parents.s AS work,
    parents.o AS parent,
    parent_titles.o AS parent_title,
    subjects.o AS concept,
    labels.o AS label
FROM links AS parents
JOIN links AS subjects ON subjects.s = parents.s
JOIN titles AS parent_titles ON parent_titles.s = parents.o
JOIN titles AS labels ON labels.s = subjects.o
WHERE parents.p = 'urn:repo#hasParent' AND subjects.p = 'urn:dc#subject'
