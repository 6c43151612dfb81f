-- Grade band and JVM Double.hashCode: low 32 bits of bits XOR (bits >>> 32), as a signed int.
WITH b AS (
    SELECT seq, stu_id, name, score,
           CASE WHEN score >= 90 THEN 'Good' WHEN score >= 80 THEN 'Fair' WHEN score >= 60 THEN 'Pass' ELSE 'Fail' END AS level,
           (score::BIT::BIGINT) AS bits
    FROM student_scores WHERE score IS NOT NULL
), h AS (
    SELECT *, (xor(bits, (bits >> 32) & 4294967295) & 4294967295) AS u FROM b
)
SELECT seq, stu_id, name, score, level,
       (CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END)::INTEGER AS hash_code
FROM h
