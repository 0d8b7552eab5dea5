-- Each path as an automaton, worked out by hand: its moves, and the states in which it may end.
WITH RECURSIVE moves(path, before, p, after) AS (VALUES
    ('contacts', 0, '{kg}knows', 1), ('contacts', 1, '{kg}knows', 1),
    ('contacts', 1, '{kg}reportsTo', 1),
    ('parts', 0, '{kg}components', 1), ('parts', 1, '{rdf}rest', 1),
    ('parts', 1, '{rdf}first', 2), ('parts', 2, '{kg}components', 1),
    ('places', 0, '{kg}lists', 1), ('places', 2, '{kg}locatedIn', 3),
    ('places', 0, '{kg}shipTo', 3), ('places', 0, '{kg}locatedIn', 3),
    ('places', 1, '{kg}shipTo', 3), ('places', 1, '{kg}locatedIn', 3),
    ('places', 3, '{kg}shipTo', 3), ('places', 3, '{kg}locatedIn', 3),
    ('places', 0, '{kg}orderedBy', 2), ('places', 1, '{kg}orderedBy', 2),
    ('places', 3, '{kg}orderedBy', 2),
    ('skip_levels', 0, '^{kg}reportsTo', 1), ('skip_levels', 1, '^{kg}reportsTo', 0),
    ('skip_levels', 0, '{kg}memberOf', 2)
),
endings(path, state) AS (VALUES
    ('contacts', 1), ('parts', 2), ('places', 3), ('skip_levels', 0), ('skip_levels', 2)
),
steps AS (SELECT s, p, o FROM links UNION ALL SELECT o, '^' || p, s FROM links),
reached(path, subject, state, node) AS (
    SELECT DISTINCT path, subject, 0, subject FROM asked_subjects, endings WHERE subject IS NOT NULL
    UNION
    SELECT r.path, subject, after, o
    FROM reached r
    JOIN moves m ON m.path = r.path AND before = state
    JOIN steps ON s = node AND steps.p = m.p
)
SELECT DISTINCT path, subject, node FROM reached JOIN endings USING (path, state)
