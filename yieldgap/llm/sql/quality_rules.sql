-- Every document's measurements, the bits of the rules that it fails, and the verdicts.
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words FROM repeated, range(8) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '[.!?…。][ \t\r"'')”»]*$'))) AS n_finished_lines,
        len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
        len(list_filter(words, lambda w: NOT regexp_matches(w, '\p{L}'))) AS n_letterless_words,
        len(list_distinct(words)) AS n_distinct_words
    FROM parts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines)::INT
        + 8 * (10 * n_symbols > n_words)::INT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 12 * n_words)::INT
        + 32 * (100 * n_letterless_words > 30 * n_words)::INT
        + 64 * (100 * n_capitals > 40 * word_chars)::INT
        + 128 * (n_distinct_words * n_distinct_words < 4 * n_words)::INT
        + 256 * (2 * n_finished_lines < n_lines)::INT AS failed_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failed_bits & 3) > 0 AS base_failed, (failed_bits & 255) = 0 AS kept,
    n_lines, n_finished_lines, n_capitals, n_letterless_words, n_distinct_words, failed_bits, 2 AS policy_version
FROM ledger
