"""Reference implementations in DuckDB SQL for the corpus queries that SQL can express."""

from collections.abc import Iterable

from hitwatch.llm.repetition import DUPLICATE_NGRAM_THRESHOLDS, DUPLICATE_LINE_THRESHOLD

_WORD = r"'[^\x20\x09-\x0D]+'"
_PLACES = "unnest(range(len(words))) AS place, unnest(words) AS word"


def _ngram_sql(width: int) -> str:
    """Build SQL for the n-gram starting at each row of window ``text``; null if it is incomplete."""
    return " || ' ' || ".join(
        f"lead(word, {offset}) OVER text" for offset in range(width)
    )


def _all_ngrams_sql(widths: Iterable[int], key: str) -> str:
    """Build SQL that selects every n-gram of each ``width`` from ``places`` as column ``run``."""
    return " UNION ALL ".join(
        f"""SELECT *, {width} AS width, {_ngram_sql(width)} AS run FROM places
            WINDOW text AS (PARTITION BY {key} ORDER BY place) QUALIFY run IS NOT NULL"""
        for width in widths
    )


NEAR_DEDUP_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}) AS words
    FROM documents
), places AS (
    SELECT doc_id, {_PLACES} FROM worded
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT doc_id, run AS shingle FROM ({_all_ngrams_sql([4], "doc_id")})
        UNION
        SELECT doc_id, array_to_string(words, ' ') FROM worded WHERE len(words) BETWEEN 1 AND 3)
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM entries) USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH worded AS (
    SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, len(words) AS n_words, {_PLACES} FROM worded
), runs AS (
    {_all_ngrams_sql([3, 4, 5], "is_item, id")}
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM (SELECT DISTINCT id AS item_id, run FROM runs WHERE is_item AND width = least(n_words, 5))
), found AS (
    SELECT id AS doc_id, {{'item_id': item_id, 'containment': count(DISTINCT run) / size,
        'start_word': min(place)::INT, 'end_word': max(place + width)::INT}} AS leak
    FROM runs JOIN items USING (run) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 100 * count(DISTINCT run) >= 80 * size
)
SELECT doc_id, count(leak) > 0 AS contaminated, count(leak)::INT AS n_leaks,
       coalesce(list(leak ORDER BY leak) FILTER (leak IS NOT NULL), []) AS leaks
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

_GRAM_SHARES = ", ".join(
    f"coalesce(sum(chars) FILTER (width = {n}), 0) / greatest(word_chars, 1) AS dup_{n}gram_share"
    for n in DUPLICATE_NGRAM_THRESHOLDS
)
_GRAM_RULES = ", ".join(
    f"if(dup_{n}gram_share > {threshold}, 'dup_{n}gram_share', NULL)"
    for n, threshold in DUPLICATE_NGRAM_THRESHOLDS.items()
)

QUALITY_RULES_SQL = f"""
WITH worded AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD}) AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), places AS (
    SELECT doc_id, {_PLACES} FROM worded
), repeated AS (
    FROM ({_all_ngrams_sql(DUPLICATE_NGRAM_THRESHOLDS, "doc_id")}) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT DISTINCT doc_id, width, unnest(range(place, place + width)),
           length(unnest(string_split(run, ' '))) AS chars
    FROM repeated
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce((list_sum([length(line) FOR line IN lines])
               - list_sum([length(line) FOR line IN list_distinct(lines)])) / length(text), 0)
               AS dup_line_share
    FROM worded
), measured AS (
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, dup_line_share,
           count(*) FILTER (width = 8) AS n_repeat_words, {_GRAM_SHARES}
    FROM counted LEFT JOIN covered USING (doc_id) GROUP BY 1, 2, 3, 4, 5, 6
), judged AS (
    SELECT *, [rule FOR rule IN [if(n_words < 20, 'n_words', NULL),
        if(100 * n_repeat_words > 30 * n_words, 'n_repeat_words', NULL), {_GRAM_RULES},
        if(dup_line_share > {DUPLICATE_LINE_THRESHOLD}, 'dup_line_share', NULL)] IF rule IS NOT NULL]
        AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       len(failed_rules) = 0 AS kept, COLUMNS('gram_share'), dup_line_share, failed_rules
FROM judged
"""
