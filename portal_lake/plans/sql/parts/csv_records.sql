-- The records of each staged file that is UTF-8; the header has row_no 0.
WITH tokenized AS (
    SELECT object_key,
        regexp_extract_all(
            regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', ''),
            '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,|\n|$)') AS tokens
    FROM stage_files SEMI JOIN @stage_list USING (object_key)
),
closed AS (
    SELECT object_key, CASE WHEN ends_with(tokens[-1], ',') THEN tokens || [''] ELSE tokens END AS tokens FROM tokenized
),
pieces AS (
    SELECT object_key, generate_subscripts(tokens, 1) AS place,
        regexp_extract(unnest(tokens), '(?s)^(?:(")((?:[^"]|"")*)"?)?([^,\n]*?)(,|\r?\n|)$',
            ['quote', 'inside', 'outside', 'ending']) AS piece
    FROM closed
),
placed AS (
    SELECT *, count(*) FILTER (piece.ending <> ',') OVER (
        PARTITION BY object_key ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM pieces
)
SELECT object_key, (row_number() OVER (PARTITION BY object_key ORDER BY line) - 1)::INTEGER AS row_no,
    list(replace(piece.inside, '""', '"') || piece.outside ORDER BY place) AS cells
FROM placed
GROUP BY object_key, line
HAVING count(*) > 1 OR max(piece.quote || piece.outside) <> ''
