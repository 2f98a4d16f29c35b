-- Each document without the runs of three non-blank lines that occur earlier in the corpus.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) - 1 AS number
    FROM documents
),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER in_text AS last_line,
        [trimmed, lead(trimmed) OVER in_text, lead(trimmed, 2) OVER in_text] AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM lines)
    WHERE trimmed <> ''
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number FROM later),
ranges AS (
    SELECT doc_id, count(*) AS size, {'start': min(number)::INT, 'end': max(number)::INT + 1} AS span
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run
),
removals AS (
    SELECT doc_id, sum(size)::BIGINT AS n_removed, list(span ORDER BY span) AS removed FROM ranges GROUP BY doc_id
),
remainders AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS remainder
    FROM lines ANTI JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(remainder, '')) AS text,
    coalesce(len(string_split(documents.text, chr(10))), 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed, coalesce(removed, []) AS removed
FROM documents LEFT JOIN removals USING (doc_id) LEFT JOIN remainders USING (doc_id)
