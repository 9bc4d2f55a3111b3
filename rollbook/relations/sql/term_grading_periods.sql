-- uses: typed_sessions
SELECT school_id, school_year, t.session_name AS term_name, p.session_name AS period_name,
       t.session_id AS term_id, p.session_id AS period_id
FROM typed_sessions t
JOIN typed_sessions p USING (school_id, school_year)
WHERE t.type = 'term' AND p.type = 'gradingPeriod' AND p.session_name <> t.session_name
  AND p.begin_date >= t.begin_date AND p.end_date <= t.end_date
