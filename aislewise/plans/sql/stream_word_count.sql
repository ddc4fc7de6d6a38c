-- Running word count over the document texts: equal to the batch word count.
WITH l AS (
  SELECT UNNEST(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL
), k AS (
  SELECT UNNEST(string_split(rtrim(line, ' '), ' ')) AS word FROM l
  WHERE NOT (rtrim(line, ' ') = '' AND line <> '')
)
SELECT word, count(*) AS n FROM k GROUP BY word
