"""DuckDB versions of the corpus jobs expressible in SQL. They assume unique document ids and enumerate all n-grams."""

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(text) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
    WINDOW same AS (PARTITION BY text)
"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_PASSAGES_SQL = f"""
    WITH docs AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_LOWERCASE_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    patterns AS (
        SELECT item_id, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM items WHERE size > 0
    ),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM (SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
                     unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
              FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM docs))
        JOIN patterns USING (run)
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256, n_hit NOTNULL AS contaminated
    FROM docs LEFT JOIN (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_distinct(list(item)) AS items FROM hits GROUP BY doc_id
    ) USING (doc_id)
"""

REPEATED_PASSAGES_SQL = r"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS run
        FROM docs
    ),
    marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
        FROM (SELECT *, run NOTNULL AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
              FROM placed)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""
