SELECT * FROM graph WHERE s IN (SELECT subject FROM asked_subjects)
