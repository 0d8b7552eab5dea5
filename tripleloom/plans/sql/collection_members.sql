WITH RECURSIVE cells (head, cell, place) USING KEY (head, cell) AS (
    SELECT DISTINCT o, o, 1 FROM links WHERE p = '{kg}components'
    UNION ALL
    SELECT DISTINCT c.head, r.o, c.place + 1
    FROM cells c
    JOIN links r ON r.s = c.cell AND r.p = '{rdf}rest'
    ANTI JOIN recurring.cells seen ON seen.head = c.head AND seen.cell = r.o
)
SELECT owner.s AS product, head, place AS position, f.o AS member, f.o_kind AS member_kind
FROM links owner
JOIN cells ON head = owner.o
JOIN graph f ON f.s = cell AND f.p = '{rdf}first'
WHERE owner.p = '{kg}components'
