"""DuckDB equivalents of the corpus queries expressible in SQL. They read views named after the input tables."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS owner, item_id::VARCHAR AS item, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, NULL, text FROM documents
), pieces AS (
    -- A piece is a word with the separators before it.
    SELECT is_item, owner, item, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS pieces
    FROM texts
), words AS MATERIALIZED (
    SELECT is_item, owner, item, place, n_words,
           regexp_extract(piece, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS word,
           sum(length(piece)) OVER (PARTITION BY is_item, owner ORDER BY place) AS word_end
    FROM (SELECT is_item, owner, item, len(pieces) AS n_words, unnest(pieces) AS piece,
                 generate_subscripts(pieces, 1) AS place FROM pieces)
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER ten AS run
    FROM words
    WINDOW ten AS (PARTITION BY is_item, owner ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), occurrences AS MATERIALIZED (
    SELECT doc.owner, doc.place, len(win.run) AS width, win.item
    FROM (SELECT owner, place, run[:width] AS run
          FROM runs, (SELECT DISTINCT least(n_words, 10) AS width FROM words WHERE is_item) WHERE NOT is_item) doc
    JOIN (SELECT item, run FROM runs WHERE is_item AND (len(run) = 10 OR place = 1)) win USING (run)
), hits AS (
    SELECT owner, word, word_end, place - row_number() OVER (PARTITION BY owner ORDER BY place) AS island
    FROM words
    SEMI JOIN (SELECT owner, unnest(range(place, place + width)) AS place FROM occurrences) USING (owner, place)
    WHERE NOT is_item
), spans AS (
    SELECT owner, sum(hit)::BIGINT AS n_hit, string_agg(span_start || ':' || span_end, ',' ORDER BY span_start) AS spans
    FROM (SELECT owner, count(*) AS hit, min(word_end - length(word)) AS span_start, max(word_end) AS span_end
          FROM hits GROUP BY owner, island)
    GROUP BY owner
), items AS (
    SELECT owner, count(item) AS n_items, string_agg(item, ',' ORDER BY item) AS listed
    FROM (SELECT DISTINCT owner, item FROM occurrences) GROUP BY owner
)
SELECT owner AS doc_id,
       coalesce(len(pieces), 0) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(n_hit, 0) > 0 AS contaminated,
       coalesce(spans, '') AS spans
FROM pieces LEFT JOIN spans USING (owner) LEFT JOIN items USING (owner)
WHERE NOT is_item
"""
