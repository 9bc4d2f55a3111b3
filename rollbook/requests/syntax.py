"""Syntax constants shared by single requests and logged requests."""

AND = " AND "
OR = " OR "

# A clause is a field, the leftmost operator and a value. Two-character operators are tried first.
CLAUSE_PATTERN = "(?s)^(.*?)(!=|>=|<=|=|>|<|~)(.*)"
COUNT_PATTERN = "[0-9]{1,9}"

ALL_FIELDS = "*"
TIME_FIELD = "dateLastModified"
DEFAULT_LIMIT = 100

# Request status codes, in validation order.
NOT_FOUND = "not_found"
FORBIDDEN = "forbidden"
INVALID_LOCALE = "invalid_locale"
INVALID_FILTER_FIELD = "invalid_filter_field"
INVALID_FILTER_VALUE = "invalid_filter_value"
INVALID_SELECTION_FIELD = "invalid_selection_field"
INVALID_PAGING = "invalid_paging"
OK = "ok"
