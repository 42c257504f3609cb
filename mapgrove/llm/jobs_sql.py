"""DuckDB reference queries for the parts of the job outputs that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    text="translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_ngrams_sql(ngram_size: int) -> str:
    """Build a query that extracts n-grams of up to ``ngram_size`` words from the ``worded`` CTE.

    Each row has the n-gram (``run``), its start position (``i``) and the document's word count (``n``).
    """
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER text" for offset in range(ngram_size)
    )
    return f"""
    SELECT doc_id, i, n, concat_ws(' ', {lead_exprs}) AS run
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded)
    WINDOW text AS (PARTITION BY doc_id ORDER BY i)"""


NEAR_DUPLICATES = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, run AS shingle FROM ({_word_ngrams_sql(5)}) WHERE i <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shingled AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM shingled a JOIN shingled b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other),
components AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, size AS n_shingles, component_id, doc_id = component_id AS kept
FROM sizes JOIN components USING (doc_id)"""

UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n"""

TEXT_MEASURES = rf"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text="text")} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
repeated AS (SELECT doc_id, i FROM ({_word_ngrams_sql(3)}) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)"""
