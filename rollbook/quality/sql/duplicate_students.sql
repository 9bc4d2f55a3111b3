-- DuckDB's edit distance counts bytes, so the characters of a pair are first renamed to one byte.
WITH students AS (
    SELECT usi, birth_date, lower(trim(first_name, ' ')) AS given,
           lower(trim(last_surname, ' ')) AS family
    FROM people
    WHERE person_type = 'student'
), pairs AS (
    SELECT a, b,
           array_to_string(list_distinct(
               string_split(a.given || a.family || b.given || b.family, '')), '') AS used,
           array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '') AS bytes
    FROM students a JOIN students b ON a.birth_date = b.birth_date AND a.usi < b.usi
)
SELECT a.usi AS usi_a, b.usi AS usi_b, a.birth_date AS birth_date,
       (levenshtein(translate(a.given, used, bytes), translate(b.given, used, bytes))
        + levenshtein(translate(a.family, used, bytes), translate(b.family, used, bytes))
       )::INTEGER AS distance
FROM pairs
WHERE distance <= 1
