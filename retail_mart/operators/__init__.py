"""DataFrame -> DataFrame operators: slicing, staging, joins, the fact, data tests and audits."""
