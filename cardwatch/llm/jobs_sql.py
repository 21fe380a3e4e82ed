"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+')"
_UNPUNCTUATED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# All columns of the contamination report except `matches` and `longest_match`.
CONTAMINATION_COUNTS = f"""
WITH texts AS (SELECT doc_id, {_UNPUNCTUATED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_UNPUNCTUATED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)])
            AS phrase
    FROM items WHERE width > 0),
phrases AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
        unnest([array_to_string(words[place + 1:place + width], ' ') FOR place IN range(len(words))]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT doc_id, item_id, start + unnest(range(width)) AS word FROM phrases JOIN windows USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

# Each document's word count and its source's target. Sources reach their cap in order of size-to-weight ratio, so the
# allocation for the uncapped sources can be computed without iterating.
MIX_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WHITESPACE_SPLIT_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS words_per_weight
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source))
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
