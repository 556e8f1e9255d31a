"""Month-end reports and analyses, each a function from tables and parameters
to a DataFrame, plus a ``run_*`` job that reads the tables from a folder."""
