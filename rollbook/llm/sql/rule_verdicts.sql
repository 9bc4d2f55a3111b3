WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM placed
), repeated AS (
    SELECT row_no, place FROM passages
    WHERE len(passage) = 8
    QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM repeated, range(8) steps(step) GROUP BY ALL
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len(list_distinct(words)) AS n_distinct_words,
        len([word FOR word IN words IF regexp_matches(word, '\p{L}')]) AS n_letter_words,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) AS n_bullet_lines,
        len([line FOR line IN lines IF suffix(line, '...') OR suffix(line, '…')])
            AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (row_no)
), ledger AS (
    SELECT *,
        (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (100 * n_symbols > 10 * word_chars)::INT
        + 8 * (100 * n_letter_words < 60 * n_words)::INT
        + 16 * (100 * n_capitals > 50 * word_chars)::INT
        + 32 * (word_chars < 3 * n_words OR word_chars > 12 * n_words)::INT
        + 64 * (100 * n_dup_lines > 30 * n_lines)::INT
        + 128 * (n_distinct_words * n_distinct_words < 4 * n_words)::INT
        + 256 * (100 * n_bullet_lines > 90 * n_lines)::INT
        + 512 * (100 * n_ellipsis_lines > 30 * n_lines)::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures % 4 > 0 AS base_failed,
    failures % 32 = 0 AND bit_count(failures) <= 1 AS kept,
    n_distinct_words, n_letter_words, n_capitals, n_lines, n_bullet_lines, n_ellipsis_lines,
    failures, 2 AS policy_version
FROM ledger
