-- The phrase part of license_statements: n_words, n_base, first_word, last_word and base_labels.
WITH w AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), p AS (
  SELECT * FROM (VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
                        ('cc-by-nc', ['cc', 'by', 'nc'])) AS t(label, phrase)
), hit AS (
  SELECT doc_id, label, i - 1 AS place
  FROM (SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS i FROM w), p
  WHERE words[i:i + len(phrase) - 1] = phrase
), found AS (
  SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
  FROM hit GROUP BY doc_id
)
SELECT w.doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM w LEFT JOIN found ON w.doc_id = found.doc_id
