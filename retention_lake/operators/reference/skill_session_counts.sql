-- Sessions per skill, most frequent first.
SELECT skill_practiced, count(*) AS sessions FROM (SELECT DISTINCT * FROM sessions)
WHERE skill_practiced IS NOT NULL GROUP BY skill_practiced ORDER BY sessions DESC, skill_practiced COLLATE "C"
