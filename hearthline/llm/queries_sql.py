"""Independent DuckDB reference implementations of the SQL-expressible parts of the corpus queries, used in tests."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

BASE_QUALITY_COUNTS = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
            [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
                AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), triples AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER following || ' ' || lead(word, 2) OVER following AS triple
        FROM placed WINDOW following AS (PARTITION BY doc_id ORDER BY place)
    ), repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS covered
        FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
"""

SUBSTRING_DEDUP_REMAINING_WORDS = f"""
    WITH placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS passage
        FROM placed
    ), judged AS (
        SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
    ), covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""
