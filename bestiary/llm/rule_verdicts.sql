WITH RECURSIVE
texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT * FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_later
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_lines, 0) AS n_lines, coalesce(n_later, 0) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
),
ruled AS MATERIALIZED (
    SELECT *, n_words < 50 AS too_few_words,
           100 * n_repeat_words > 50 * n_words AS repeated_phrases,
           100 * n_dup_lines > 30 * n_lines AS repeated_lines,
           100 * n_symbols > 10 * n_words AS many_symbols,
           word_chars NOT BETWEEN 3 * n_words AND 12 * n_words AS odd_word_length,
           too_few_words OR repeated_phrases AS base_failed,
           repeated_phrases OR repeated_lines OR many_symbols OR odd_word_length AS junk
    FROM measured
),
hosts AS MATERIALIZED (SELECT host, count(*)::DOUBLE AS size, count_if(junk)::DOUBLE AS failures FROM ruled GROUP BY host),
-- Each step weighs the hosts by the precision that the last estimate gives them.
priors(step, mean, dispersion) AS (
    SELECT 0, 0::DOUBLE, 1::DOUBLE
    UNION ALL
    SELECT step + 1, average, CASE WHEN room > 1e-12 * total THEN least(greatest((spread - by_sampling) / room, 0), 1) ELSE 0 END
    FROM (
        SELECT step, sum(weight) AS total, sum(weight * rate) / total AS average,
               sum(weight * rate * rate) - total * average * average AS spread,
               average * (1 - average) * (sum(weight / size) - sum(weight * weight / size) / total) AS by_sampling,
               average * (1 - average) * (total - sum(weight * weight) / total) - by_sampling AS room
        FROM (
            SELECT step, size, failures / size AS rate, size / (1 + dispersion * (size - 1)) AS weight
            FROM priors JOIN hosts ON host IS NOT NULL AND step < 3
        )
        GROUP BY step
    )
),
verdicts AS (
    SELECT host, (failures * dispersion + (1 - dispersion) * mean) / (size * dispersion + 1 - dispersion) AS shrunk,
           coalesce(shrunk, 0) AS host_junk_rate,
           CASE WHEN host IS NULL THEN 'checked' WHEN shrunk > 0.5 THEN 'rejected'
                WHEN shrunk < 0.02 THEN 'trusted' ELSE 'checked' END AS host_verdict
    FROM hosts LEFT JOIN priors ON step = 3
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND (host_verdict = 'trusted' OR host_verdict = 'checked' AND NOT junk) AS kept,
       concat_ws(',', if(too_few_words, 'too_few_words', NULL), if(repeated_phrases, 'repeated_phrases', NULL),
                 if(repeated_lines, 'repeated_lines', NULL), if(many_symbols, 'many_symbols', NULL),
                 if(odd_word_length, 'odd_word_length', NULL)) AS failed_rules,
       ruled.host, host_junk_rate, host_verdict
FROM ruled JOIN verdicts ON ruled.host IS NOT DISTINCT FROM verdicts.host
