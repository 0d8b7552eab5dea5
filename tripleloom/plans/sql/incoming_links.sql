SELECT * FROM graph WHERE o_kind <> 3 AND o IN (SELECT subject FROM asked_subjects)
