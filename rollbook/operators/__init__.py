"""DataFrame operators shared across jobs, designed to handle heavy data skew."""
