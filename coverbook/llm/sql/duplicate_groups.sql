WITH RECURSIVE
words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, unnest(
    [array_to_string(words[place:place + 4], ' ')
     FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
  FROM words WHERE len(words) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY ALL),
links AS MATERIALIZED (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)),
reachable(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON one = reached),
components AS (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
