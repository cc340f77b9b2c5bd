"""Sources and sinks: the project tables, raw log lines, the external text
staging table, the log-format export and the relational database."""
