"""Writers: lead fact log, dimensions, sync state, CSV and JSON exports."""
