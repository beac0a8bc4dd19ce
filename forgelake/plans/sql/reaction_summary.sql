-- Reaction counts per subject, the six classic kinds by exact content.
WITH r AS (SELECT DISTINCT ON (reaction_id) * FROM reactions)
SELECT subject_type, subject_id, count(*) AS total,
       count(*) FILTER (WHERE content = '+1') AS plus_one,
       count(*) FILTER (WHERE content = '-1') AS minus_one,
       count(*) FILTER (WHERE content = 'laugh') AS laugh,
       count(*) FILTER (WHERE content = 'confused') AS confused,
       count(*) FILTER (WHERE content = 'heart') AS heart,
       count(*) FILTER (WHERE content = 'hooray') AS hooray
FROM r GROUP BY 1, 2
