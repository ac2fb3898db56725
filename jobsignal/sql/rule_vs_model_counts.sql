SELECT c.category, (SELECT count(*) FROM fixture WHERE v1_category = c.category) AS v1_count,
       (SELECT count(*) FROM fixture WHERE predicted_category = c.category) AS v2_count
FROM (VALUES ('NoAction'), ('Cold'), ('Require Follow Up'), ('Urgent')) c(category)
