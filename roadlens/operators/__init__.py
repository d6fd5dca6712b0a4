"""DataFrame operators: relational building blocks, data-quality checks, approximate summaries
and the fatality model."""
