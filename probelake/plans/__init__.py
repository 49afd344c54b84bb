"""End-to-end batch jobs that read an archive or a table and store their results."""
