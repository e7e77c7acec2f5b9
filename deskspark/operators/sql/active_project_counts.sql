-- Total and active projects.
SELECT count(*) AS total_projects, count(CASE WHEN status = 'active' THEN 1 END) AS active_projects FROM projects
