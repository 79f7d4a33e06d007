"""Table schemas, scans and sinks."""

from cohortlens.sources.tables import COHORT_TABLES, PARTICIPANT_TABLES, SCHEMAS, flag_columns, scan, scan_all

__all__ = ["COHORT_TABLES", "PARTICIPANT_TABLES", "SCHEMAS", "flag_columns", "scan", "scan_all"]
