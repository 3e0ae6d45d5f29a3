-- DuckDB has no CRC-32, so it is computed for each distinct word, bit by bit with the reflected polynomial 0xEDB88320.
WITH words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
), hashed AS (
    SELECT word, xor(list_reduce(
        list_transform(regexp_extract_all(hex(encode(word)), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda crc, byte: list_reduce(
            range(8), lambda state, bit: xor(state >> 1, (state & 1) * 3988292384), xor(crc, byte)
        ),
        4294967295::BIGINT
    ), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words)
), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS s, count(*) FILTER (is_target)::DOUBLE AS t
    FROM words JOIN hashed USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight
    FROM documents LEFT JOIN (words JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scores AS (
    SELECT *, weight + floor(
        -1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296))
    )::BIGINT AS score
    FROM weights
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
