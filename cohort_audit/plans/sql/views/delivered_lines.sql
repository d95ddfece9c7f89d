-- Every line that counts, numbered within its file. A comma separates fields where an even number of quotes precede it.
WITH lines AS (
    SELECT extract_id, generate_subscripts(kept, 1) AS line_number, string_split(unnest(kept), ',') AS pieces
    FROM (SELECT extract_id,
                 [line FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')
                  IF replace(line, ' ', '') <> ''] AS kept
          FROM csv_extracts)
), pieces AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER earlier, 0) % 2 = 0 AS starts_field
    FROM (SELECT extract_id, line_number, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM lines)
    WINDOW earlier AS (PARTITION BY extract_id, line_number ORDER BY place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), fields AS (
    SELECT extract_id, line_number, field, string_agg(piece, ',' ORDER BY place) AS text
    FROM (SELECT *, count_if(starts_field) OVER (PARTITION BY extract_id, line_number ORDER BY place) AS field
          FROM pieces)
    GROUP BY ALL
)
SELECT extract_id, line_number, list(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text) ORDER BY field) AS fields
FROM fields
GROUP BY ALL
