WITH declarations AS (
    SELECT DISTINCT if(class LIKE '%Class', 'class', 'property') AS role, s AS element, true AS declared
    FROM typed
    WHERE class IN ('{rdfs}Class', '{owl}Class', '{rdf}Property',
        '{owl}ObjectProperty', '{owl}DatatypeProperty', '{owl}AnnotationProperty')
),
counted (role, element, uses) AS (
    SELECT 'class', class, count(*) FROM typed GROUP BY class
    UNION ALL
    SELECT 'property', p, count(*) FROM graph GROUP BY p
)
SELECT role, element, coalesce(declared, false) AS declared, coalesce(uses, 0) AS uses
FROM declarations FULL JOIN counted USING (role, element)
