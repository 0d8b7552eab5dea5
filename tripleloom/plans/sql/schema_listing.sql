SELECT row_number() OVER (ORDER BY type, s) AS position, type, s AS entity, type || ': ' || s AS line
FROM typed
JOIN (VALUES
    ('{rdfs}Class', 'rdfs:Class'),
    ('{owl}Class', 'owl:Class'),
    ('{rdf}Property', 'rdf:Property'),
    ('{owl}ObjectProperty', 'owl:ObjectProperty'),
    ('{owl}DatatypeProperty', 'owl:DatatypeProperty'),
    ('{owl}AnnotationProperty', 'owl:AnnotationProperty')
) AS kinds (class, type) USING (class)
