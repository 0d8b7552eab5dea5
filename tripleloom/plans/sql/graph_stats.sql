SELECT count(*) AS triple_count,
    count(DISTINCT s) AS unique_subjects,
    count(DISTINCT p) AS unique_predicates,
    count(DISTINCT (o, o_kind, o_dt, o_lang)) AS unique_objects
FROM graph
