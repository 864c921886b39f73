"""DuckDB reference implementations of two text queries, comparing lines and n-grams by value instead of by hash."""

QUALITY_RULES = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    )
    WHERE place >= 4
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS word FROM windows)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(array_to_string(words, ' '), '[0-9]', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, sha256(text) AS content, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE len(words) > 0
), judged_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) > 5 AS goes
    FROM lines
), per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (goes) AS n_lines_removed,
        sum(len(words)) FILTER (goes)::BIGINT AS n_words_removed
    FROM judged_lines
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_lines_removed, 0) AS n_lines_removed,
        len(words) - coalesce(n_words_removed, 0) AS n_words_left
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
), judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        n_lines_removed > 0 AND (n_words_left < 5 OR 5 * n_words_left < n_words) AS depleted
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, n_lines_removed, n_words_left, depleted
FROM judged
"""

BENCHMARK_HITS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS text_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, is_item, place, width,
        list(word) OVER (PARTITION BY text_no, width ORDER BY place ROWS width - 1 PRECEDING) AS phrase
    FROM (
        SELECT text_no, id, is_item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    ) JOIN widths ON NOT is_item OR width = least(n_words, 10)
    QUALIFY len(phrase) = width
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place - doc.width + 1, doc.place + 1)) AS word
    FROM windows doc JOIN windows item ON doc.phrase = item.phrase AND item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""
