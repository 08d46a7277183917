"""DuckDB reference queries for the job results. Each query covers a subset of its job's output columns."""

# Unigram baseline for ``suffix_tree_scores``. The ``training`` table holds the ids of the training set.
UNIGRAM_BASELINE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
GROUP BY doc_id, n
"""

# Per-document text statistics for ``line_frequency_rules``.
TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           [l FOR l IN string_split(t, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, i
    FROM (
        SELECT doc_id, unnest(range(1, len(w) - 3)) AS i,
               unnest([array_to_string(w[k:k + 4], ' ') FOR k IN range(1, len(w) - 3)]) AS passage
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT i + k) AS words FROM repeated, range(5) r(k) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Host, path and matching explicit rule for ``url_verdicts``.
LISTED_URL_RULES_SQL = r"""
WITH urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(h, p) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(h || p, length(h || p)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || h) AND starts_with(path, p)
GROUP BY ALL
"""

# Transcripts for ``chat_transcripts``, computed by brute-force pairwise comparison of conversations.
MAXIMAL_CONVERSATIONS_SQL = """
WITH logged AS (
    SELECT conv_id,
           list('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10)
                ORDER BY turn NULLS LAST, role, md5(text)) AS messages
    FROM (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
        FROM conversations
    )
    GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, count(*) AS n_copies, array_to_string(messages, '') AS text
FROM logged a
WHERE NOT EXISTS (
    FROM logged b WHERE len(b.messages) > len(a.messages) AND b.messages[:len(a.messages)] = a.messages
)
GROUP BY messages
"""
