"""DuckDB equivalents of the corpus query columns that can be expressed in SQL. Requires a ``documents`` view."""

LICENSE_BASE_MATCHES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'),
           (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')
), places AS (
    SELECT doc_id, label,
           unnest(list_filter(range(len(words)), lambda i: words[i + 1 : i + len(phrase)] = phrase)) AS place
    FROM split JOIN phrases ON list_has_all(words, phrase)
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
"""

QUALITY_BASE_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS place,
           unnest(list_transform(range(len(words) - 4), lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_words FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n_words, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * n_repeat_words > 20 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
