WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
sets AS (
  SELECT doc_id, list_distinct([array_to_string(words[first:first + 4], ' ')
                                FOR first IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS shingles
  FROM words),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
  SELECT a.doc_id, b.doc_id AS other
  FROM members a JOIN members b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
  SELECT doc_id, doc_id AS other FROM sets
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
