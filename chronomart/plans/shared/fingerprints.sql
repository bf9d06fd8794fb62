-- Spark's `hash` of each raw id and its names: 32-bit Murmur3 from seed 42, chained over the non-null values.
-- Each value becomes a list of steps: one per block, and those of the final mix.
WITH raw AS (
    SELECT employee_id AS id, employee_first_name AS first_name, employee_last_name AS last_name FROM employee_extracts
    UNION
    SELECT supplier_id, supplier_name, NULL FROM supplier_extracts
), encoded AS (
    SELECT raw.*, 0 AS place, [(id >> (8 * i)) & 255 FOR i IN range(8)] AS bytes FROM raw WHERE id IS NOT NULL
    UNION ALL
    SELECT raw.*, place, [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(name)), '..')]
    FROM raw, (VALUES (1, first_name), (2, last_name)) names(place, name)
    WHERE name IS NOT NULL
), blocked AS (
    SELECT *,
        [bytes[i] + (bytes[i + 1] << 8) + (bytes[i + 2] << 16) + (bytes[i + 3] << 24) FOR i IN range(1, len(bytes) - 2, 4)]
        || [if(byte < 128, byte, byte + 4294967040) FOR byte IN bytes[len(bytes) // 4 * 4 + 1:]] AS blocks
    FROM encoded
), stepped AS (
    SELECT *,
        [{op: 'block', k: (((k << 15) | (k >> 17)) % 4294967296) * 461845907 % 4294967296}
         FOR k IN [block::HUGEINT * 3432918353 % 4294967296 FOR block IN blocks]]
        || [{op: 'xor', k: len(bytes)}, {op: 'shift', k: 16}, {op: 'times', k: 2246822507},
            {op: 'shift', k: 13}, {op: 'times', k: 3266489909}, {op: 'shift', k: 16}] AS steps
    FROM blocked
), chained AS (
    SELECT id, first_name, last_name, flatten(list(steps ORDER BY place)) AS steps FROM stepped GROUP BY ALL
    UNION ALL
    SELECT NULL, NULL, NULL, []
)
SELECT id, first_name, last_name,
    ((list_reduce([{op: 'seed', k: 42::HUGEINT}] || steps, lambda h, s: {op: 'state', k: CASE s.op
        WHEN 'block' THEN ((xor(h.k, s.k) << 13) | (xor(h.k, s.k) >> 19)) * 5 + 3864292196
        WHEN 'xor' THEN xor(h.k, s.k)
        WHEN 'shift' THEN xor(h.k, h.k >> s.k)
        ELSE h.k * s.k
    END % 4294967296}).k + 2147483648) % 4294967296 - 2147483648)::INT AS change_hash
FROM chained
