"""DataFrame -> DataFrame operators: reports, joins, validation and publishing steps."""
