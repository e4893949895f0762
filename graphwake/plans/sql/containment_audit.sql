-- uses: container_children, named_parents
SELECT
    parent,
    child,
    CASE
        WHEN named.child IS NULL THEN if(harvested, 'not_named', 'child_missing')
        WHEN listed.child IS NOT NULL THEN 'agreed'
        ELSE if(named.parent IN (SELECT doc_uri FROM triples), 'not_listed', 'parent_missing')
    END AS state
FROM container_children AS listed
FULL JOIN named_parents AS named USING (parent, child)
