"""End-to-end jobs and one entry point per report over a folder of tables."""
