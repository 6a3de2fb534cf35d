WITH texts AS (
    SELECT portal, dataset_id, title, regexp_extract_all(lower(concat_ws(' ', title, description)), '[\pL\pN]+') AS words
    FROM @current_descriptors
),
hits AS (
    SELECT portal, dataset_id, title, size, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT *, len(words) AS size, unnest(words) AS word FROM texts)
    WHERE word IN ('water', 'quality', 'inspection')
    GROUP BY portal, dataset_id, title, size, word
),
scores AS (
    SELECT portal, dataset_id, title,
        sum(ln(1 + ((SELECT count(*) FROM texts) - holders + 0.5) / (holders + 0.5)) * 2.2 * occurrences
            / (occurrences + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM texts)))) AS score
    FROM hits
    GROUP BY portal, dataset_id, title
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, portal, dataset_id))::INTEGER AS place, *
FROM scores
QUALIFY place <= 50
