"""Sources and sinks: input directories, workbooks, CSV, catalog tables and relational databases."""
