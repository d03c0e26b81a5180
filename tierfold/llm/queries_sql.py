"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

_LOWER_WORDS = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE split AS ({_LOWER_WORDS}),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM ({_LOWER_WORDS})),
counts AS (
    SELECT token, count(*) AS c FROM tokens JOIN folds USING (doc_id)
    WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

QUALITY_LEDGER = r"""
WITH split AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, place, [word, lead(word) OVER ahead, lead(word, 2) OVER ahead] AS phrase
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM split LEFT JOIN covered USING (doc_id)),
ruled AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (2 * n_repeat_words > n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (2 * n_dup_lines > n_lines)::INT
        + 16 * (word_chars < 2 * n_words)::INT
        + 32 * (word_chars > 15 * n_words)::INT
        + 64 * (5 * n_letters < 3 * word_chars)::INT
        + 128 * (2 * n_capitals > n_letters)::INT AS failure_bits
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & 3 > 0 AS base_failed,
    failure_bits & (15 + 128) = 0 AND bit_count(failure_bits) <= 1 AS kept,
    n_lines, n_letters, n_capitals, failure_bits, 2 AS policy_version
FROM ruled
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
walked AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS gone
    FROM judged, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
),
counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM walked GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted
"""
