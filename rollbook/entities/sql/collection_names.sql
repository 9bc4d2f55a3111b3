FROM (VALUES
    ('academicSessions', 'academicSessions'), ('classes', 'classes'), ('courses', 'courses'),
    ('demographics', 'demographics'), ('enrollments', 'enrollments'), ('orgs', 'orgs'),
    ('users', 'users'), ('terms', 'academicSessions'), ('gradingPeriods', 'academicSessions'),
    ('schools', 'orgs'), ('students', 'users'), ('teachers', 'users')
) listed (collection, entity)
