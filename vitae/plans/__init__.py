"""End-to-end plans: reports, stored-table updates and runnable jobs."""
