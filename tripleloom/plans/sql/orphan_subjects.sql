SELECT s FROM graph WHERE s NOT IN (SELECT o FROM links)
