-- Every project, listed under its owner.
SELECT * FROM projects
