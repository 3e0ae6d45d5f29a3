-- For each policy and rule, what the rule rejects and what dropping it alone would bring back.
-- uses: quality_rules
WITH rules(rule, flag) AS (
    VALUES ('few_words', 1), ('repeated_passages', 2), ('repeated_lines', 4), ('many_symbols', 8),
        ('odd_word_length', 16), ('letterless_words', 32), ('shouting', 64), ('small_vocabulary', 128),
        ('unfinished_lines', 256)
), policies(policy_version, mask) AS (
    VALUES (1, 3), (2, 255), (3, 511)
), cases AS (
    SELECT policies.policy_version, rule, failed_bits, n_words,
        (failed_bits & flag) > 0 AS fails, (failed_bits & mask) = flag AS alone
    FROM quality_rules, policies JOIN rules ON (mask & flag) > 0
)
SELECT policy_version, rule, count(*) FILTER (fails) AS n_failed, count(*) FILTER (alone) AS n_regained,
    coalesce(sum(n_words) FILTER (alone), 0)::BIGINT AS words_regained,
    bit_and(failed_bits) FILTER (fails) AS always_with, bit_or(failed_bits) FILTER (fails) AS ever_with
FROM cases
GROUP BY policy_version, rule
